"""Per-position reference implementations of alignment parsing, gene assignment and QC metrics."""

import re
from collections import Counter, defaultdict

from tests.plain.text import Row, group_by, is_number, parse_sample_name, strip

SPLICE_MOTIFS = {
    "GTAG": "GT/AG",
    "CTAC": "GT/AG",
    "GCAG": "GC/AG",
    "CTGC": "GC/AG",
    "ATAC": "AT/AC",
    "GTAT": "AT/AC",
}
OVERLAP_MODES = ("union", "intersection-strict", "intersection-nonempty")


def parse_cigar_operations(cigar, codes):
    return [
        (int(length), code)
        for length, code in re.findall(f"([0-9]+)([{codes}])", cigar or "")
    ]


def with_geometry(record):
    """Return the record with `covered` (contig, position) pairs, splice `gaps`, `end`, `strand` and `sense` added."""
    covered, gaps, position = [], [], record.pos or 1
    for length, operation in parse_cigar_operations(record.cigar, "MDN=X"):
        if operation in "M=X":
            covered += [(record.contig, position + offset) for offset in range(length)]
        elif operation == "N":
            gaps.append((record.contig, position, position + length - 1))
        position += length
    is_reverse = bool(record.flag & 16)
    return record.but(
        covered=covered,
        gaps=gaps,
        end=position - 1,
        strand="+-"[is_reverse],
        sense="+-"[is_reverse != (record.mate == 2)],
    )


def is_valid_cigar(cigar):
    operations = re.findall("([0-9]+)([MIDNSHP=X])", cigar)
    fully_parsed = "".join(length + code for length, code in operations) == cigar
    return (
        fully_parsed
        and all(is_number(length) and int(length) for length, _ in operations)
        and bool(set(cigar) & set("M=X"))
    )


def parse_sam_records(lines):
    seen = set()
    for line in sorted(lines, key=lambda line: (line.file_name, line.line_no)):
        fields = strip(line.line_text).split("\t")
        if (
            fields[0].startswith("@")
            or len(fields) < 11
            or not all(is_number(fields[i]) for i in (1, 3, 4))
        ):
            continue
        flag = int(fields[1])
        contig = fields[2]
        pos = int(fields[3])
        cigar = fields[5]
        if flag & 4:
            contig = pos = cigar = None
        elif contig == "*" or pos == 0 or not is_valid_cigar(cigar):
            continue
        nh_values = [
            int(tag[5:])
            for tag in fields[11:]
            if tag.startswith("NH:i:") and is_number(tag[5:])
        ]
        key = parse_sample_name(line.file_name), fields[0], 2 if flag & 128 else 1
        row = line.pick(
            "file_name", "line_no", **dict(zip(("sample_name", "read_id", "mate"), key))
        )
        yield row.but(
            flag=flag,
            contig=contig,
            pos=pos,
            mapq=int(fields[4]),
            cigar=cigar,
            nh=nh_values[0] if nh_values else int(not flag & 4),
            read_len=0 if fields[9] == "*" else len(fields[9]),
            is_primary=not flag & 2304 and key not in seen,
        )
        if not flag & 2304:
            seen.add(key)


def hits_to_records(hits):
    for hit in hits:
        flag = hit.paired + 16 * (hit.strand == "-") + 256 * (hit.hit > 1)
        yield hit.but(
            read_id=(hit.file_name, hit.line_no), flag=flag, is_primary=hit.hit == 1
        )


def build_fragments(records):
    for rows in group_by(
        map(with_geometry, records), "sample_name", "read_id"
    ).values():
        if primary := [row for row in rows if row.is_primary]:
            mapped = [row for row in primary if row.pos]
            yield rows[0].pick(
                "sample_name",
                "read_id",
                primary=primary,
                mapped=mapped,
                passing=[row for row in mapped if not row.flag & 512],
                placed=[row for row in rows if row.pos and not row.flag & 2048],
                unique=bool(mapped) and all(row.nh <= 1 for row in mapped),
            )


def index_exons_by_position(exons):
    index = defaultdict(list)
    for exon in exons:
        for position in range(exon.start_pos, exon.end_pos + 1):
            index[exon.contig, position].append(exon)
    return index


def index_models_by_position(models):
    index = defaultdict(list)
    for model in models:
        for position in model.positions:
            index[model.contig, position].append(model)
    return index


def find_overlapping_genes(record, exons_at, min_overlap=1):
    overlaps = Counter(
        gene
        for locus in set(record.covered)
        for gene in {exon.gene for exon in exons_at.get(locus, ())}
    )
    return {gene for gene, overlap in overlaps.items() if overlap >= min_overlap}


def by_overlap(fragment, exons_at, min_overlap=1):
    if not fragment.unique:
        return "multimapping" if fragment.mapped else "unmapped", None
    gene_sets = [
        find_overlapping_genes(record, exons_at, min_overlap)
        for record in fragment.mapped
    ]
    genes = set.intersection(*gene_sets) or set.union(*gene_sets)
    return (
        ("assigned", min(genes))
        if len(genes) == 1
        else ("ambiguity" if genes else "nofeatures", None)
    )


def by_sets(fragment, exons_at, mode="union"):
    if not fragment.unique:
        return "alignment_not_unique" if fragment.mapped else "not_aligned", None
    if any(record.mapq < 10 for record in fragment.mapped):
        return "too_low_aQual", None
    gene_sets = [
        {
            exon.gene
            for exon in exons_at.get(locus, ())
            if exon.strand in (".", record.sense)
        }
        for record in fragment.mapped
        for locus in record.covered
    ]
    if mode == "intersection-nonempty":
        gene_sets = [genes for genes in gene_sets if genes] or [set()]
    genes = set.union(*gene_sets) if mode == "union" else set.intersection(*gene_sets)
    return (
        ("assigned", min(genes))
        if len(genes) == 1
        else ("ambiguous" if genes else "no_feature", None)
    )


def overlap_metrics(fragments, exons_at, min_overlap=1):
    status_counts = Counter(
        by_overlap(fragment, exons_at, min_overlap)[0] for fragment in fragments
    )
    unassigned_statuses = (
        "ambiguity",
        "multimapping",
        "nofeatures",
        "unmapped",
        "mappingquality",
    )
    return {"QC_featureCount_assigned": status_counts["assigned"]} | {
        f"QC_featureCount_unassigned_{name}": status_counts[name]
        for name in unassigned_statuses
    }


def set_metrics(fragments, exons_at):
    status_counts = Counter(by_sets(fragment, exons_at)[0] for fragment in fragments)
    return {
        f"QC_HTSeq_{name}": status_counts[name]
        for name in (
            "no_feature",
            "ambiguous",
            "too_low_aQual",
            "not_aligned",
            "alignment_not_unique",
        )
    }


def mapping_metrics(fragments):
    too_many_loci = [
        fragment
        for fragment in fragments
        if not fragment.mapped and any(record.nh > 10 for record in fragment.primary)
    ]
    return {
        "QC_STAR_Number_of_input_reads": len(fragments),
        "QC_STAR_Uniquely_mapped_reads_number": sum(
            fragment.unique for fragment in fragments
        ),
        "QC_STAR_Number_of_reads_mapped_to_multiple_loci": sum(
            bool(fragment.mapped) and not fragment.unique for fragment in fragments
        ),
        "QC_STAR_Number_of_reads_mapped_to_too_many_loci": len(too_many_loci),
    }


def classify_splice_motif(gap, genome):
    contig, start, end = gap
    contig_seq = genome.get(contig, "")
    is_valid_gap = end - start >= 3 and end <= len(contig_seq)
    return SPLICE_MOTIFS.get(
        is_valid_gap and contig_seq[start - 1 : start + 1] + contig_seq[end - 2 : end],
        "Non-canonical",
    )


def splice_metrics(fragments, genome, introns):
    gaps = [
        gap
        for fragment in fragments
        if fragment.unique
        for record in fragment.mapped
        for gap in record.gaps
    ]
    counts = {
        "Total": len(gaps),
        "Annotated_(sjdb)": sum(gap in introns for gap in gaps),
    }
    counts |= {
        name: sum(classify_splice_motif(gap, genome) == name for gap in gaps)
        for name in (*SPLICE_MOTIFS.values(), "Non-canonical")
    }
    return {
        f"QC_STAR_Number_of_splices:_{name}": count for name, count in counts.items()
    }


def junctions(fragments, genome, introns):
    fragments_by_gap = defaultdict(list)
    for fragment in fragments:
        for gap in {gap for record in fragment.mapped for gap in record.gaps}:
            fragments_by_gap[gap].append(fragment)
    for gap, gap_fragments in fragments_by_gap.items():
        unique_count = sum(fragment.unique for fragment in gap_fragments)
        row = Row(
            **dict(zip(("contig", "first_pos", "last_pos"), gap)),
            motif=classify_splice_motif(gap, genome),
            annotated=gap in introns,
        )
        yield row.but(
            unique_fragments=unique_count,
            other_fragments=len(gap_fragments) - unique_count,
            samples=len(group_by(gap_fragments, "sample_name")),
        )


def pairing(fragment):
    mate1_hits, mate2_hits = (
        {
            (row.contig, row.pos, row.strand, row.cigar): row
            for row in fragment.placed
            if row.mate == mate
        }.values()
        for mate in (1, 2)
    )
    spans = [
        max(a.end, b.end) - min(a.pos, b.pos) + 1
        for a in mate1_hits
        for b in mate2_hits
        if a.contig == b.contig
        and a.strand != b.strand
        and (a.pos <= b.end if a.strand == "+" else b.pos <= a.end)
    ]
    spans = [span for span in spans if span <= 20000]
    pair_class = (
        "concordant"
        if spans
        else "discordant" if len(mate1_hits) == len(mate2_hits) == 1 else "unpaired"
    )
    row = fragment.pick(
        "sample_name",
        "read_id",
        hits1=len(mate1_hits),
        hits2=len(mate2_hits),
        concordant_hits=len(spans),
    )
    return row.but(
        min_span=min(spans, default=None),
        pair_class=(
            pair_class if any(record.flag & 1 for record in fragment.primary) else None
        ),
    )


def concordance_metrics(fragments):
    rows = [pairing(fragment) for fragment in fragments]
    pairs = [row for row in rows if row.pair_class]
    unpaired_hit_counts = [
        row.hits1 for row in rows if row.pair_class in (None, "unpaired")
    ]
    unpaired_hit_counts += [row.hits2 for row in rows if row.pair_class == "unpaired"]
    metrics = {
        "reads;_of_these:": len(rows),
        "were_paired;_of_these:": len(pairs),
        "were_unpaired;_of_these:": len(rows) - len(pairs),
    }
    metrics["aligned_discordantly_1_time"] = sum(
        row.pair_class == "discordant" for row in rows
    )
    for hits, name in enumerate(("0_times", "exactly_1_time", ">1_times")):
        metrics[f"aligned_concordantly_{name}"] = sum(
            min(row.concordant_hits, 2) == hits for row in pairs
        )
        metrics[f"aligned_{name}"] = sum(
            min(count, 2) == hits for count in unpaired_hit_counts
        )
    return {f"QC_HISAT_{name}": count for name, count in metrics.items()}


def index_regions_by_position(models, ribosomal_exons):
    annotations = [
        ("intronic", model.contig, range(model.tx_start, model.tx_end + 1))
        for model in models
    ]
    annotations += [("utr", model.contig, model.positions) for model in models]
    for model in filter(lambda model: model.cds_start, models):
        annotations.append(
            (
                "coding",
                model.contig,
                [
                    pos
                    for pos in model.positions
                    if model.cds_start <= pos <= model.cds_end
                ],
            )
        )
    annotations += [
        ("ribosomal", exon.contig, range(exon.start_pos, exon.end_pos + 1))
        for exon in ribosomal_exons
    ]
    return {
        (contig, position): region
        for region, contig, positions in annotations
        for position in positions
    }


def region_metrics(
    fragments, regions, names=("ribosomal", "coding", "utr", "intronic", "intergenic")
):
    bases_by_region = Counter(
        regions.get(locus, "intergenic")
        for fragment in fragments
        for record in fragment.passing
        for locus in record.covered
    )
    pf_bases = sum(
        record.read_len
        for fragment in fragments
        for record in fragment.primary
        if not record.flag & 512
    )
    totals = {
        "QC_picard_pf_bases": pf_bases,
        "QC_picard_pf_aligned_bases": bases_by_region.total(),
    }
    return totals | {f"QC_picard_{name}_bases": bases_by_region[name] for name in names}


def strand_metrics(fragments, models_at, specificity, ignored):
    counts = Counter()
    for record in (record for fragment in fragments for record in fragment.passing):
        stranded_genes = {
            (model.strand, model.gene)
            for locus in record.covered
            for model in models_at.get(locus, ())
        }
        if record.contig == ignored:
            counts["ignored"] += 1
        elif len(stranded_genes) == 1 and specificity != "NONE":
            is_correct = (
                min(stranded_genes)[0] == record.sense
            ) == specificity.startswith("FIRST")
            counts["correct_strand" if is_correct else "incorrect_strand"] += 1
    return {
        f"QC_picard_{name}_reads": counts[name]
        for name in ("ignored", "correct_strand", "incorrect_strand")
    }


def compute_gene_body_coverage(fragments, models):
    bins_by_locus = defaultdict(list)
    for isoforms in group_by(models, "gene").values():
        model = min(isoforms, key=lambda model: (-len(model.positions), model.line_no))
        for offset, position in enumerate(
            model.positions if model.strand == "+" else model.positions[::-1]
        ):
            bins_by_locus[model.contig, position].append(
                100 * offset // len(model.positions)
            )
    for sample, sample_fragments in group_by(fragments, "sample_name").items():
        bases_by_bin = Counter(
            bin_no
            for fragment in sample_fragments
            for record in fragment.passing
            for locus in record.covered
            for bin_no in bins_by_locus.get(locus, ())
        )
        for bin_no in range(100):
            relative_coverage = (
                bases_by_bin[bin_no] / (bases_by_bin.total() / 100)
                if bases_by_bin
                else None
            )
            yield Row(
                sample_name=sample,
                bin_no=bin_no,
                bases=bases_by_bin[bin_no],
                relative_coverage=relative_coverage,
            )


def estimate_abundances(candidate_sets, get_length):
    weights = {target: 1.0 for targets in candidate_sets for target in targets}
    for _ in range(20):
        expected_counts = dict.fromkeys(weights, 0.0)
        for targets in candidate_sets:
            total = sum(weights[target] / get_length(target) for target in targets)
            for target in targets:
                expected_counts[target] += weights[target] / get_length(target) / total
        weights = expected_counts
    return weights


def find_compatible_models(fragment, models_at):
    models_per_base = [
        {model.line_no: model for model in models_at.get(locus, ())}
        for record in fragment.mapped
        for locus in record.covered
    ]
    gaps = [gap[1:] for record in fragment.mapped for gap in record.gaps]
    return {
        key
        for key, model in models_per_base[0].items()
        if all(key in models for models in models_per_base)
        and set(gaps) <= set(model.introns)
    }


def build_gene_groups(fragments, exons_at, genes):
    groups = {gene: frozenset([gene]) for gene in genes}
    representative_genes = []
    for records in (
        records
        for fragment in fragments
        for records in group_by(fragment.placed, "mate").values()
    ):
        if overlapping_genes := set().union(
            *(find_overlapping_genes(record, exons_at) for record in records)
        ):
            representative_genes.append(min(overlapping_genes))
            merged_group = frozenset().union(
                *(groups[gene] for gene in overlapping_genes)
            )
            groups.update(dict.fromkeys(merged_group, merged_group))
    mate_counts = Counter(groups[gene] for gene in representative_genes)
    return [
        Row(
            gene=gene,
            group_name=min(group),
            group_size=len(group),
            group_mates=mate_counts[group],
        )
        for gene, group in groups.items()
    ]
