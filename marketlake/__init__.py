"""marketlake: a Spark-native daily lake and relational validator for marketplace exports.

The library turns raw order, line, payment, review and dimension exports into a
lake of datasets filed under each order's purchase day, publishes lookup
snapshots, and checks the exports against a 17-table relational model.  Every
job is a set-based DataFrame plan: one plan per dataset covers every day at once.
"""

__version__ = "0.1.0"
