"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Either may
contain nulls or duplicates. Operators that return documents preserve all other columns, and
overwrite any with the same name as an output column. Nothing else in the library depends on this
package.
"""
