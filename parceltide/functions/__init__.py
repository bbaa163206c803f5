"""Column expressions that are independent of the session time zone and ANSI mode.

Column arguments are column names or Spark SQL expressions. Streaming queries rebuild their plans for
every micro-batch, and a SQL string needs one JVM call whereas chained Column operators need dozens.
"""
