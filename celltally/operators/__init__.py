"""DataFrame transformations for the analysis pipeline. They do not read or write user files.

The operators share four schemas:

* reads: one row per fragment with (file_name, line_no, sample_name, read_id) and both mates' fields.
* records: one row per alignment of a mate, as returned by `sources.sam.read_sam`.
* fragments: one row per (sample_name, read_id) with its mates' primary records; see `fragments`.
* measures: one row per (sample_name, kind, feature) with a `tally`; `kind` is gene or qc.
"""
