"""civicflow: service-request analytics on Spark.

Bronze request fetches are cleaned into Silver, modelled into a Gold star
schema (a request fact, three dimensions, four marts), checked against data
contracts and summarised by dashboard reports. Every step is a DataFrame
operator; see the README for the job list.
"""

__version__ = "0.1.0"
