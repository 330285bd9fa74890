"""Report definitions, implemented as DataFrame transformations.

Most are lazy. Those that sample for hot keys or checkpoint a reused result run those steps eagerly
when called.
"""
