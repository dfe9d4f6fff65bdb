"""casework: customer-care case analytics on Spark.

Inbound case files carry nested JSON documents (a customer, their case, and the
case's awards, bookings, tickets, flight legs and complaints).  This package
turns them into flat entity tables, a wide case view, curated tables and a
published table of compensation events, in batch or as files arrive.  It also
stages history extracts, rolls flight legs up per case and answers analytical
questions over award and feedback history.

Everything is expressed with the DataFrame / Spark SQL / Structured Streaming
APIs so that Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
