"""caselens: batch and streaming analytics over planning-application case records.

The library answers the questions a planning data team asks of its case
records -- how many there are, who handles and submits them, what the case
texts say, and how long public consultations last -- as Spark DataFrame jobs.

Layout:

* ``functions`` -- column expressions (date parsing, tokenising, JSON checks,
  report formatting) that stay inside Spark's generated code.
* ``sources``   -- readers for the record table and for raw JSON Lines extracts,
  and schema inference over them.
* ``operators`` -- DataFrame -> DataFrame building blocks (counts, top-N, word
  frequencies, durations, sketches, versioning, quality checks).
* ``plans``     -- named jobs that read tables from a folder, compose operators
  and write text reports; also the SQL surface.
* ``streaming`` -- the same analyses kept current over Structured Streaming.
"""

__version__ = "0.1.0"
