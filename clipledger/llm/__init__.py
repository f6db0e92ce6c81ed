"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

No other part of the library imports this subpackage. Operators take a DataFrame of documents and the names of
their input columns. Other columns never affect scores or processing, regardless of their names. An output column
overwrites any existing column with the same name.

Most operators scan their input more than once, so it must be deterministic. If a DataFrame depends on random
values or the current time, materialize it first.
"""
