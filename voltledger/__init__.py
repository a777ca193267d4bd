"""voltledger: electricity billing analytics on Spark.

Validates billing tables, reports on consumption, prices fixed, spot-indexed and
flat-rate tariffs in exact decimals, drafts monthly invoices with a reason for every
rejection, and registers supply contracts with the regulator, in batch or as a stream.

Every operation is a DataFrame -> DataFrame function that works on all contracts at
once; the runnable jobs in :mod:`voltledger.jobs` load the tables from a folder and
apply them with the default run parameters.
"""

__all__ = ["jobs"]
