"""Reference local alignment using the full dynamic programming (DP) matrix of read bases by genome positions."""

from collections import defaultdict
from functools import cache

import numpy as np

from tests.plain import counting, genome
from tests.plain.text import Row, reverse_complement

MIN_SCORE = 30
MIN_INTRON = 21
MAX_INTRON = 20_000
MAX_SPAN = 20_000

# Each DP cell packs its score and alignment start into one integer: score * POINT + ref_start * POSITION + read_start.
POINT, POSITION = 1 << 40, 1 << 16


def _shift_right(values, steps):
    return np.concatenate([np.full(steps, -POINT), values])[: len(values)]


def _rolling_max(values, width):
    """Return the maximum over a trailing window of `width` values at each index."""
    if len(values) <= width:
        return np.maximum.accumulate(values)
    blocks = np.pad(values, (0, -len(values) % width), constant_values=-POINT).reshape(
        -1, width
    )
    prefix_max = np.maximum.accumulate(blocks, axis=1)
    suffix_max = np.maximum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1]
    return np.maximum(prefix_max.ravel(), _shift_right(suffix_max.ravel(), width - 1))[
        : len(values)
    ]


def find_best_alignment_ends(read, text, introns, indels=True, new_introns=True):
    """Return the best score and the (ref_start, read_start, ref_end, read_end) of the alignments that reach it."""
    ref_bases = np.frombuffer(text.encode(), np.uint8)
    ref_positions = np.arange(len(text))
    donors, acceptors = np.array(introns, int).reshape(-1, 2).T
    prev_row = insertion_scores = np.full(len(text), -POINT)
    best_score, endpoints = MIN_SCORE, []
    for read_pos, base in enumerate(read):
        diagonal_scores = _shift_right(prev_row, 1)
        row = np.maximum(diagonal_scores, ref_positions * POSITION + read_pos)
        np.maximum.at(row, acceptors + 1, prev_row[donors - 1])
        if new_introns:
            row = np.maximum(
                row,
                _shift_right(
                    _rolling_max(prev_row, MAX_INTRON - MIN_INTRON + 1), MIN_INTRON + 1
                )
                - 10 * POINT,
            )
        if indels:
            deletion_scores = (
                _shift_right(np.maximum.accumulate(prev_row + ref_positions * POINT), 2)
                - (ref_positions + 2) * POINT
            )
            row = np.maximum(row, np.maximum(deletion_scores, insertion_scores))
            insertion_scores = np.maximum(
                insertion_scores - POINT, diagonal_scores - 4 * POINT
            )
        prev_row = row + np.where(
            (ref_bases == ord(base)) & (base != "N"), POINT, -2 * POINT
        )
        if (row_max := prev_row.max() // POINT) >= best_score:
            tied_ends = np.flatnonzero(prev_row >= row_max * POINT)
            endpoints = endpoints * int(row_max == best_score) + [
                (*divmod(prev_row[ref_end] % POINT, POSITION), ref_end, read_pos)
                for ref_end in tied_ends
            ]
            best_score = row_max
    return best_score, endpoints


class OptimalAligner:
    """Aligner that searches within the maximum intron length of every k-mer a read shares with the genome.

    Uses k = 12, or k = 16 for large genomes.
    """

    def __init__(self, contigs, introns):
        self.contigs, self.introns, self.placements = (
            contigs,
            introns,
            cache(self._placements),
        )
        self.is_large = sum(map(len, contigs.values())) > MAX_INTRON
        self.size = 16 if self.is_large else 12
        self.words = defaultdict(list)
        for name, contig_seq in contigs.items():
            for start in range(len(contig_seq) - self.size + 1):
                self.words[
                    contig_seq[start : start + self.size].replace("N", "-")
                ].append((name, start))

    def _regions(self, read):
        kmers = (read[offset : offset + self.size] for offset in range(len(read)))
        regions = []
        seed_hits = {locus for kmer in kmers for locus in self.words.get(kmer, ())}
        for name, position in sorted(seed_hits):
            start = max(position - MAX_INTRON - len(read), 0)
            end = position + MAX_INTRON + len(read)
            if not (regions and regions[-1][0] == name and start <= regions[-1][2]):
                regions.append([name, start, end])
            regions[-1][2] = min(end, len(self.contigs[name]))
        return regions

    def _placements(self, seq, **options):
        """Return the top-scoring alignments, deduplicating those that start or end on the same diagonal."""
        candidates = []
        for strand, read in (("+", seq), ("-", reverse_complement(seq))):
            for name, start, end in self._regions(read):
                contig_introns = [
                    (donor - start - 1, acceptor - start - 1)
                    for contig, donor, acceptor in self.introns
                    if contig == name
                ]
                region_introns = [
                    (donor, acceptor)
                    for donor, acceptor in contig_introns
                    if 0 < donor and acceptor + 1 < end - start
                ]
                score, endpoints = find_best_alignment_ends(
                    read, self.contigs[name][start:end], region_introns, **options
                )
                seen_diagonals = set()
                for ref_start, read_start, ref_end, read_end in endpoints:
                    if seen_diagonals.isdisjoint(
                        diagonals := {ref_start - read_start, ref_end - read_end}
                    ):
                        span = {
                            "pos": start + ref_start + 1,
                            "end": start + ref_end + 1,
                        }
                        candidates.append(
                            Row(contig=name, strand=strand, score=score, **span)
                        )
                    seen_diagonals |= diagonals
        best_score = max((hit.score for hit in candidates), default=None)
        return [hit for hit in candidates if hit.score == best_score]

    def chosen(self, seq, mate_seq):
        """Return the top-scoring alignments, keeping only those concordant with the mate if there are any."""

        def is_concordant(hit, mate_hit):
            forward, reverse = (hit, mate_hit) if hit.strand == "+" else (mate_hit, hit)
            span = max(hit.end, mate_hit.end) - min(hit.pos, mate_hit.pos) + 1
            on_opposite_strands = (
                hit.contig == mate_hit.contig and hit.strand != mate_hit.strand
            )
            return (
                on_opposite_strands and forward.pos <= reverse.end and span <= MAX_SPAN
            )

        hits = self.placements(seq)
        mate_hits = self.placements(mate_seq) if mate_seq and len(hits) > 1 else []
        return [
            hit
            for hit in hits
            if any(is_concordant(hit, mate_hit) for mate_hit in mate_hits)
        ] or hits


def walk_cigar(seq, hit):
    """Yield (op, ref_pos, read_pos, length) for each CIGAR operation, with read_pos in reference orientation."""
    ref_pos, read_pos = hit.pos, 0
    for length, op in counting.parse_cigar_operations(hit.cigar, "MIDNS"):
        yield op, ref_pos, read_pos, length
        ref_pos = ref_pos + length * (op in "MDN")
        read_pos = read_pos + length * (op in "MIS")
    assert read_pos == len(seq)


def rescore_hit(seq, hit, contigs, introns):
    """Recompute a hit's mismatch count and alignment score from its CIGAR."""
    read = seq if hit.strand == "+" else reverse_complement(seq)
    mismatches = 0
    score = 0
    for op, ref_pos, read_pos, length in walk_cigar(seq, hit):
        if op == "M":
            ref_bases = contigs[hit.contig][ref_pos - 1 : ref_pos - 1 + length]
            mismatches += genome.mismatches(
                read[read_pos : read_pos + length], ref_bases
            )
            score += length
        elif op in "ID":
            score -= 3 + length
        elif op == "N" and (hit.contig, ref_pos, ref_pos + length - 1) not in introns:
            assert MIN_INTRON <= length <= MAX_INTRON
            score -= 10
    return mismatches, score - 3 * mismatches


def extract_variants(mate, hit, text):
    """Yield (pos, ref_bases, alt_bases, kind) for each variant in a hit against the contig sequence `text`."""
    read, qual = (
        (mate.seq, mate.qual)
        if hit.strand == "+"
        else (reverse_complement(mate.seq), mate.qual[::-1])
    )
    for op, ref_pos, read_pos, length in walk_cigar(mate.seq, hit):
        if op == "M":
            for offset in range(length):
                ref_base = text[ref_pos - 1 + offset]
                alt_base = read[read_pos + offset]
                if (
                    ref_base != alt_base
                    and "N" not in ref_base + alt_base
                    and ord(qual[read_pos + offset]) - 33 >= 20
                ):
                    yield ref_pos + offset, ref_base, alt_base, "substitution"
        elif op == "D" or (op == "I" and "N" not in read[read_pos : read_pos + length]):
            indel_bases = (
                read[read_pos : read_pos + length]
                if op == "I"
                else text[ref_pos - 1 : ref_pos - 1 + length]
            )
            while ref_pos > 2 and text[ref_pos - 2] == indel_bases[-1]:
                ref_pos = ref_pos - 1
                indel_bases = indel_bases[-1] + indel_bases[:-1]
            short_allele = text[ref_pos - 2]
            long_allele = text[ref_pos - 2] + indel_bases
            yield (
                (ref_pos - 1, short_allele, long_allele, "insertion")
                if op == "I"
                else (ref_pos - 1, long_allele, short_allele, "deletion")
            )
