"""procura: procurement analytics on Spark DataFrames.

Matches items to vendors, recommends specifications from purchase history,
links bills of materials to past orders, scores suppliers, applies sourcing
rules, and assembles purchase orders and requests for quotation.  Every
operator takes and returns lazy DataFrames; the ``*_job`` functions in
``procura.plans`` load the tables from a folder and run one query end to end.
"""

__all__ = ["session", "schemas", "tables"]
