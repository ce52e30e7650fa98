"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Every operator takes a DataFrame and the names of its id and text columns, and reads no other column unless documented,
so extra columns never collide with its own. It returns one narrow row per input row, identified by ``doc_id``;
:mod:`emenda.llm.corpus` joins these results back to the full rows. All operators handle edge cases the same way:

* Null text is treated as empty text, and an empty input produces an empty result.
* Texts are never truncated, regardless of length.
* Rows that share an id must be exact duplicates. Each one is counted and gets a result row.
* A row with a null id also gets a result row, but it cannot be joined back, so filters never drop or replicate it.
"""
