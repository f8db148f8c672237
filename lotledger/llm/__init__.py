"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, label, mix, archive and tokenize document tables. They take and
return DataFrames; :mod:`lotledger.llm.jobs` applies each to the tables in a data directory.
"""

from lotledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
