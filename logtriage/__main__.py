from logtriage.cli import main

main()
