"""Jobs over a folder of tables: each reads its inputs, runs its plan and returns the result.

Every job takes ``(spark, tables_dir)``.  Jobs that write tables do so under
the session's shared checkpoint folder and return what they wrote, read back.
Each job's SQL constant states the same result in plain SQL over the raw
tables (registered as views under their names); the tests compare the two.
"""
