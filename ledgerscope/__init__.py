"""ledgerscope: Spark jobs that validate public-ledger export lines and report on them.

Start with ``ledgerscope.jobs`` (one entry point per report, taking a session
and a landing root) or the DataFrame-level functions in ``ledgerscope.plans``.
"""

__version__ = "0.1.0"
