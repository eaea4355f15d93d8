"""Jobs that prepare text corpora for training language models. Nothing else in the library imports them.

A document table has ``doc_id`` (bigint) and ``text`` (string) columns. Unless an operator states otherwise:

- null text is treated as empty, and an empty table produces an empty result;
- IDs may be null or duplicated: every row is a document, and null IDs sort last;
- other columns are ignored or passed through unchanged, regardless of their names;
- each text is loaded in full, so task memory scales with the longest text, not with the corpus size.

Results may depend on small checkpoint tables in the shared folder. Compute and write results inside a
``logsilt.session.temporary_checkpoints`` block so that these tables are cleaned up afterwards.
"""
