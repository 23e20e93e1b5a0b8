"""Join-based read alignment: join seeds to a k-mer index, then verify the candidate loci.

Every aligner maps each distinct sequence to a bounded array of placements. `mates` deduplicates reads
into distinct sequences and joins the placements back to the original reads.
"""
