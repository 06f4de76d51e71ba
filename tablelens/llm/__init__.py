"""Prepare text corpora for language model training.

* Filtering: ``line_frequency``, ``quality_classifier``, ``decontamination``, ``secret_scan``.
* Deduplication: ``simhash`` and ``minhash`` for documents, ``line_dedup`` for lines.
* Repair: ``spelling_variants`` for words, ``conversation_repair`` for chats.
* Output: ``mixing``, ``sharding``, ``chat_format``, ``warc_writer`` and ``warc_reader``.

Document tables have the columns ``doc_id`` and ``text``; see ``documents`` for how edge cases are handled.
``queries`` applies each operator with its production parameters, and also requires the columns ``source`` and
``n_chars`` (metadata for the quality classifier). The rest of the library does not depend on this package.
"""
