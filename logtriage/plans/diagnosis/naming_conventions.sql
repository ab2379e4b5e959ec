-- The patterns for a program's name and frames. PROGRAM stands for the name.
SELECT '^.+INFO SparkContext: Submitted application:.+ (\w+)$' AS name_pattern,
       '^.+at PROGRAM\$\$anonfun\$\d+\.apply\(PROGRAM\.scala:(\d+)\)$' AS closure_pattern,
       '^.+at PROGRAM\$\.main\(PROGRAM\.scala:(\d+)\)$' AS main_pattern
