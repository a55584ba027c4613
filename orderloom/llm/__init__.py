"""Text preparation for language-model training: archiving, filtering, deduplication, redaction and tokenisation.

Each operator takes and returns DataFrames, and ``queries`` binds them to the tables in a data directory. Operators
that process each document independently append columns to their input, replacing any with the same names.
"""

from orderloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
