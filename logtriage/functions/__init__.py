"""Column expressions for parsing log text. They use only Spark's built-in functions, so rows never leave the JVM.

Where a text argument is typed as ``str``, it is the name of the column containing the text.
"""
