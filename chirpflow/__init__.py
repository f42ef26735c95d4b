"""chirpflow: Spark jobs for short-text and social data.

The package cleans and tokenizes messages, builds vocabularies and features,
trains and applies sentiment models and word vectors, counts words and
sentiment over time windows (in batch and on streams), computes mention
graphs, follow relations and feeds, and pulls rows out of stored web pages.

Layout:

* ``functions``  Column -> Column building blocks (text masks, tokenizers,
  dates, hashing) shared by batch and streaming jobs.
* ``sources``    readers and writers for the tables, CSV corpora, JSON
  archives, payload topics and versioned table snapshots.
* ``operators``  DataFrame -> DataFrame jobs grouped by domain.
* ``plans``      named jobs of the form ``job(spark, base_dir)`` that read the
  tables under ``base_dir`` and run the operators, plus expected-result SQL for
  the ones whose result can be stated exactly.
* ``streaming``  Structured Streaming versions of the message-topic jobs.
"""

__version__ = "0.1.0"
