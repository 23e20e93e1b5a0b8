"""Reference implementations of genome and annotation parsing, and exhaustive genome and transcript alignment."""

from collections import defaultdict

from tests.plain.text import (
    Row,
    group_lines_by_file,
    is_number,
    reverse_complement,
    runs,
    strip,
    tokens,
)


def parse_fasta_files(lines):
    sequences_by_file = defaultdict(dict)
    for file_name, rows in group_lines_by_file(lines).items():
        entries = [[""]]
        for text in filter(None, (strip(row.line_text) for row in rows)):
            if text.startswith(">"):
                entries.append(tokens(text[1:])[:1] or [""])
            else:
                entries[-1].append(
                    "".join(
                        base.upper() if base in "ACGTacgt" else "N" for base in text
                    )
                )
        for seq_name, *seq_lines in entries:
            if seq_name and seq_lines:
                sequences_by_file[file_name].setdefault(seq_name, "".join(seq_lines))
    return sequences_by_file


def parse_gtf_attributes(text):
    parts, in_quotes, attributes = [""], False, {}
    for character in text:
        in_quotes ^= character == '"'
        if character == ";" and not in_quotes:
            parts.append("")
        else:
            parts[-1] += character
    for part in filter(None, map(strip, parts)):
        value = strip(part.removeprefix(tokens(part)[0]))
        attributes.setdefault(
            tokens(part)[0],
            value[1:-1] if len(value) > 1 and value[0] == value[-1] == '"' else value,
        )
    return attributes


def parse_gtf_exons(lines):
    for line in lines:
        fields = strip(line.line_text).split("\t")
        if (
            len(fields) != 9
            or fields[0].startswith("#")
            or fields[2] != "exon"
            or fields[6] not in ("+", "-", ".")
        ):
            continue
        attributes = parse_gtf_attributes(fields[8])
        if (
            is_number(fields[3])
            and is_number(fields[4])
            and 1 <= int(fields[3]) <= int(fields[4])
            and attributes.get("gene_name")
        ):
            row = line.pick(
                "line_no",
                contig=fields[0],
                start_pos=int(fields[3]),
                end_pos=int(fields[4]),
                strand=fields[6],
            )
            yield row.but(
                gene=attributes["gene_name"],
                **{
                    key: attributes.get(key)
                    for key in ("gene_id", "gene_type", "transcript_id")
                },
            )


def transcripts(lines):
    first_line_nos = {
        strip(line.line_text): line.line_no
        for line in sorted(lines, key=lambda line: -line.line_no)
    }
    for text, line_no in first_line_nos.items():
        fields = text.split("\t")
        if text.startswith("#") or len(fields) != 11 or fields[3] not in ("+", "-"):
            continue
        starts, ends = (field.removesuffix(",").split(",") for field in fields[9:])
        if not all(map(is_number, fields[4:9] + starts + ends)) or not len(
            starts
        ) == len(ends) == int(fields[8]):
            continue
        exons = [(int(start) + 1, int(end)) for start, end in zip(starts, ends)]
        tx_start, tx_end, cds_start, cds_end = (
            int(fields[4]) + 1,
            int(fields[5]),
            int(fields[6]) + 1,
            int(fields[7]),
        )
        exon_gaps = [
            (left[1] + 1, right[0] - 1) for left, right in zip(exons, exons[1:])
        ]
        if all(tx_start <= start <= end <= tx_end for start, end in exons) and all(
            a <= b + 1 for a, b in exon_gaps
        ):
            row = Row(
                line_no=line_no,
                **dict(zip(("gene", "transcript", "contig", "strand"), fields)),
            )
            yield row.but(
                tx_start=tx_start,
                tx_end=tx_end,
                cds_start=cds_start if cds_start <= cds_end else None,
                cds_end=cds_end if cds_start <= cds_end else None,
                exons=exons,
                introns=[(a, b) for a, b in exon_gaps if a <= b],
                positions=[
                    position
                    for start, end in exons
                    for position in range(start, end + 1)
                ],
            )


def extract_spliced_sequences(models, genome):
    for model in models:
        if model.positions[-1] <= len(genome.get(model.contig, "")):
            yield model, "".join(
                genome[model.contig][position - 1] for position in model.positions
            )


def build_kmer_index(sequences):
    kmer_index = defaultdict(list)
    for name, seq in sequences.items():
        for start in range(len(seq) - 15):
            if "N" not in (kmer := seq[start : start + 16]):
                kmer_index[kmer].append((name, start))
    return kmer_index


def mismatches(read, ref_bases):
    return sum(a != b or a == "N" for a, b in zip(read, ref_bases, strict=True))


def max_mismatches(read):
    return 2 if len(read) >= 48 else 1


def matches(read, sequences, kmer_index):
    """Yield (name, start, mismatches) for every ungapped alignment within the mismatch limit.

    In any such alignment, at least one of the read's first three non-overlapping 16-mers matches exactly.
    """
    candidates = {
        (name, start - offset)
        for offset in (0, 16, 32)
        for name, start in kmer_index.get(read[offset : offset + 16], ())
    }
    for name, start in candidates:
        if 0 <= start <= len(sequences[name]) - len(read):
            if (
                mismatch_count := mismatches(
                    read, sequences[name][start : start + len(read)]
                )
            ) <= max_mismatches(read):
                yield name, start, mismatch_count


class GenomeAligner:
    def __init__(self, genome, introns, longest):
        self.genome = genome
        self.introns = introns
        self.places = build_kmer_index(genome)
        self.junctions = {
            (contig, intron_start, intron_end, min(longest, intron_start - 1)): genome[
                contig
            ][: intron_start - 1][-longest:]
            + genome[contig][intron_end : intron_end + longest]
            for contig, intron_start, intron_end in introns
            if intron_end < len(genome.get(contig, ""))
        }
        self.junction_places = build_kmer_index(self.junctions)

    def gapped(self, read):
        for (contig, intron_start, intron_end, flank), start, _ in matches(
            read, self.junctions, self.junction_places
        ):
            if 3 <= flank - start <= len(read) - 3:
                yield contig, intron_start - (
                    flank - start
                ), flank - start, intron_end - intron_start + 1
        for contig, prefix_start in self.places.get(read[:16], ()):
            for suffix_contig, suffix_start in self.places.get(read[-16:], ()):
                if (
                    contig == suffix_contig
                    and 21
                    <= (gap := suffix_start + 16 - prefix_start - len(read))
                    <= 20000
                ):
                    mismatch_count = 0
                    for split in range(16, len(read) - 15):
                        yield contig, prefix_start + 1, split, gap
                        if (
                            mismatch_count := mismatch_count
                            + (read[split] != self.genome[contig][prefix_start + split])
                        ) > 2:
                            break

    def placements(self, seq):
        reads = {"+": seq, "-": reverse_complement(seq)}
        candidates = [
            ((mismatch_count, 0), (contig, start + 1, strand, 0), (), f"{len(seq)}M")
            for strand, read in reads.items()
            for contig, start, mismatch_count in matches(read, self.genome, self.places)
        ]
        for strand, read in (
            () if any(rank == (0, 0) for rank, *_ in candidates) else reads.items()
        ):
            for contig, pos, split, gap in self.gapped(read):
                contig_seq = self.genome[contig]
                intron_start = pos + split
                intron_end = pos + split + gap - 1
                mismatch_count = mismatches(
                    read,
                    contig_seq[pos - 1 : intron_start - 1]
                    + contig_seq[intron_end : intron_end + len(read) - split],
                )
                if mismatch_count <= max_mismatches(read):
                    is_canonical = gap >= 4 and contig_seq[
                        intron_start - 1 : intron_start + 1
                    ] + contig_seq[intron_end - 2 : intron_end] in ("GTAG", "CTAC")
                    tiebreaker = (
                        (contig, intron_start, intron_end) not in self.introns,
                        not is_canonical,
                        split,
                    )
                    candidates.append(
                        (
                            (mismatch_count, 1),
                            (contig, pos, strand, gap),
                            tiebreaker,
                            f"{split}M{gap}N{len(read) - split}M",
                        )
                    )
        best_rank = min(candidates, default=[None])[0]
        best_by_locus = {}
        for rank, locus, _, cigar in sorted(candidates):
            if rank == best_rank:
                best_by_locus.setdefault(locus, (*locus[:3], cigar, rank[0]))
        return sorted(best_by_locus.values())


class TranscriptAligner:
    def __init__(self, genome, models):
        self.models = {model.line_no: model for model in models}
        self.texts = {
            model.line_no: seq
            for model, seq in extract_spliced_sequences(models, genome)
        }
        self.places = build_kmer_index(self.texts)

    def placements(self, seq):
        candidates = set()
        for strand, read in (("+", seq), ("-", reverse_complement(seq))):
            for line_no, start, mismatch_count in matches(
                read, self.texts, self.places
            ):
                blocks = runs(
                    dict.fromkeys(
                        self.models[line_no].positions[start : start + len(read)]
                    )
                )
                skips = [
                    f"{right[0] - left[1] - 1}N"
                    for left, right in zip(blocks, blocks[1:])
                ]
                cigar = "".join(
                    f"{block_end - block_start + 1}M{skip}"
                    for (block_start, block_end, _), skip in zip(blocks, [*skips, ""])
                )
                candidates.add(
                    (
                        self.models[line_no].contig,
                        blocks[0][0],
                        strand,
                        cigar,
                        mismatch_count,
                    )
                )
        min_mismatches = min((alignment[-1] for alignment in candidates), default=None)
        return sorted(
            alignment for alignment in candidates if alignment[-1] == min_mismatches
        )


def align(fragments, aligner):
    alignment_cache = {}
    for fragment in fragments:
        for mate_no, mate in enumerate(fragment.mates, start=1):
            if mate.seq not in alignment_cache:
                alignment_cache[mate.seq] = (
                    aligner.placements(mate.seq) if len(mate.seq) >= 32 else []
                )
            nh = min(len(alignment_cache[mate.seq]), 11)
            row = fragment.pick(
                "file_name",
                "line_no",
                "sample_name",
                mate=mate_no,
                nh=nh,
                mapq=60 if nh == 1 else 0,
            )
            row = row.but(read_len=len(mate.seq), paired=len(fragment.mates) == 2)
            for hit_no, alignment in enumerate(
                alignment_cache[mate.seq] if 1 <= nh <= 10 else [[None] * 5], start=1
            ):
                yield row.but(
                    hit=hit_no,
                    **dict(
                        zip(
                            ("contig", "pos", "strand", "cigar", "mismatches"),
                            alignment,
                        )
                    ),
                )
