"""The reports, as functions from typed DataFrames to result DataFrames.

``monthly``, ``recipients``, ``contracts``, ``blocks`` and ``scams`` hold the
batch reports; ``quality`` the validation profiles; ``graph`` and ``models``
the transfer-graph analyses and recipient models; ``runs`` and ``upserts`` the
jobs that write.
"""
