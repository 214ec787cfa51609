"""Preparation of language-model training data on Spark.

Each module is one operator over tables of documents, web pages, chats or vectors:

* ``fingerprints``  order-sensitive MinHash signatures of texts
* ``token_files``   token ids in length-delimited, checksummed record files
* ``line_dedup``    lines that many documents share are dropped
* ``warc``          web archive that stores every payload once
* ``packing``       documents cut into power-of-two training sequences
* ``quality``       rule table that keeps or rejects documents
* ``chat``          conversations as marked-up training text with a loss mask
* ``pii``           personal data replaced by consistent surrogates
* ``simhash``       near copies found through error-correcting keys
* ``mixing``        a training order that mixes sources by weight
* ``licenses``      licence notices found through their rarest words
* ``spelling``      words that one letter tells apart, and their usual form
* ``negatives``     hard negatives for training on vectors

``jobs`` applies them to the landed tables.
"""
