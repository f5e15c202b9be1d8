"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns) or web pages, and stands on its own:

* ``language`` -- language identification with a byte convolutional network
* ``lines`` -- removal of lines repeated across documents
* ``copies`` -- exact duplicates, with frequent texts split off
* ``simhash`` -- near duplicates by SimHash and covering bit masks
* ``quality`` -- text quality rules and boilerplate lines per host
* ``passages`` -- removal of long repeated byte strings by suffix arrays
* ``bpe`` -- encoding and decoding with a byte-pair vocabulary
* ``packing`` -- packing documents into fixed-length training sequences
* ``sharding`` -- stable assignment of records to weighted shards
* ``warc`` -- web archives: writing, normalising and reading back

``queries`` applies them to a folder of tables.
"""
