"""Training-data operators: extraction, filtering, deduplication, mixing, sharding and encoding of text corpora.

Each module holds one operator with a general interface and a thin query over the corpus tables
(``documents``, ``pages``, ``benchmark``). A word is a run of characters other than the ASCII white
space 0x09-0x0D and 0x20.
"""
