"""Jobs that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:
``warc`` (text and metadata records from archived pages), ``nearest`` (exact
top-k by inner product), ``simhash`` and ``passages`` (near copies of documents
and of passages), ``langid``, ``copies`` (exact copies), ``chat`` (formatted
conversations), ``token_store`` (token ids on disk), ``mixing`` and ``packing``.
"""
