"""Cold-start analytics over serverless request traces, as Spark DataFrame jobs.

Raw landed trace lines are checked per file and rolled up to per-minute series; the series get
rolling, lag, trend and forward-looking label columns; deployed models' probabilities are
aligned, evaluated and blended; and warming policies are backtested per function.
"""
