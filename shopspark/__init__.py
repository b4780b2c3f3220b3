"""shopspark: online-shop analytics and bulk state changes as Spark jobs.

The library reads the shop's tables (accounts, products, purchases, ...) and
its raw inputs (the API request log and the payment gateway's webhook feed)
from Parquet and expresses every report, audit and state change as DataFrame
or Structured Streaming operators, so Catalyst plans them and they scale with
the data.

Layout:

* ``sources``   - table schemas and readers, request-log and webhook parsing,
                  JDBC reads, CSV/JSON exports and snapshot publishing.
* ``functions`` - reusable column expressions (text folding, time bounds,
                  JSON field extraction, shop business rules).
* ``operators`` - the operators themselves, one module per area.
* ``plans``     - runnable jobs taking ``(spark, data_dir)``.
* ``streaming`` - the live feeds built on Structured Streaming.
"""

__version__ = "0.1.0"
