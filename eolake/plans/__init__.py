"""Ready-made jobs, one function per question, each taking (spark, data folder) and returning a DataFrame.

Jobs are grouped by the table family they read.  Where a job's answer can be stated as plain SQL,
a `.sql` file of the same name sits beside it; it describes the same rows and serves as an
independent check of the Spark plan.
"""
