"""Reference implementations for tool report parsing, per-chunk counts and statistics on the aggregated counts."""

import math
import re
import statistics
from collections import Counter
from fractions import Fraction

from tests.plain.text import Row, group_by, is_number, parse_sample_name, strip, tokens

# Lowercased labels of the additive metrics in a STAR log.
ALIGNER_LOG_LABELS = (
    "number of input reads",
    "uniquely mapped reads number",
    "number of splices: total",
    "number of splices: annotated (sjdb)",
    "number of splices: gt/ag",
    "number of splices: gc/ag",
    "number of splices: at/ac",
    "number of splices: non-canonical",
    "number of reads mapped to multiple loci",
    "number of reads mapped to too many loci",
)

# Lowercased names of the additive columns in a Picard RNA-seq metrics report.
RNA_METRIC_NAMES = (
    "pf_bases",
    "pf_aligned_bases",
    "ribosomal_bases",
    "coding_bases",
    "utr_bases",
    "intronic_bases",
    "intergenic_bases",
    "ignored_reads",
    "correct_strand_reads",
    "incorrect_strand_reads",
)


def aligner_log(lines):
    for fields in (strip(line).split("\t") for line in lines):
        label = fields[0].strip("| ")
        if len(fields) > 1 and label.lower() in ALIGNER_LOG_LABELS:
            yield "qc", "QC_STAR_" + label.replace(" ", "_"), strip(fields[1])


def aligner_summary(lines):
    for line in map(strip, lines):
        match = re.match(r"([0-9]+)\s?(\([0-9.]+%\))?\s?", line, re.ASCII)
        if match and not re.match("[0-9.]+%", line):
            yield "qc", "QC_HISAT_" + line[match.end() :].replace(" ", "_"), match[1]


def count_table(lines):
    return [
        ("gene", fields[0], fields[-1])
        for fields in map(tokens, lines[2:])
        if len(fields) > 1
    ]


def count_summary(lines):
    rows = (strip(line).split("\t") for line in lines)
    return [
        ("qc", "QC_featureCount_" + row[0].lower(), row[1])
        for row in rows
        if len(row) == 2 and row[0] != "Status"
    ]


def set_counts(lines):
    for name, value in (fields for fields in map(tokens, lines) if len(fields) == 2):
        yield (
            ("qc", "QC_HTSeq_" + name.strip("_"), value)
            if name.startswith("__")
            else ("gene", name, value)
        )


def rna_metrics(lines):
    for marker, header, values in zip(lines, lines[1:], lines[2:]):
        if re.match(r"##\s*METRICS CLASS", strip(marker), re.ASCII):
            for name, value in zip(header.split("\t"), values.split("\t")):
                if strip(name).lower() in RNA_METRIC_NAMES:
                    yield "qc", "QC_picard_" + strip(name).lower(), strip(value)


REPORT_PARSERS = {
    ".Log.final.out": aligner_log,
    ".hisat.txt": aligner_summary,
    ".counts.txt": count_table,
    ".counts.txt.summary": count_summary,
    ".htseq.txt": set_counts,
    ".RNA_Metrics": rna_metrics,
}


def parse_report_metrics(uploads):
    for file_name, rows in group_by(uploads, "file_name").items():
        for suffix in filter(file_name.endswith, REPORT_PARSERS):
            latest_text, totals = (
                max(rows, key=lambda row: (row.written_at, row.report_id)).report_text,
                Counter(),
            )
            for kind, feature, value in REPORT_PARSERS[suffix](
                (latest_text or "").split("\n")
            ):
                if is_number(value):
                    totals[kind, feature] += int(value)
            report = Row(
                file_name=file_name,
                ending=suffix,
                chunk_name=file_name.removesuffix(suffix),
                sample_name=parse_sample_name(file_name),
            )
            yield from (
                report.but(kind=kind, feature=feature, tally=count)
                for (kind, feature), count in totals.items()
            )


def audit_report_uploads(uploads, metrics):
    metrics_by_chunk = group_by(metrics, "chunk_name")
    for chunk_name in {
        row.file_name.removesuffix(suffix)
        for row in uploads
        for suffix in REPORT_PARSERS
        if row.file_name.endswith(suffix)
    }:
        by_suffix = group_by(metrics_by_chunk[chunk_name], "ending")
        input_rows = [
            row
            for row in by_suffix[".Log.final.out"]
            if row.feature.lower() == "qc_star_number_of_input_reads"
        ]
        input_rows = input_rows or [
            row
            for row in by_suffix[".hisat.txt"]
            if row.feature == "QC_HISAT_reads;_of_these:"
        ]
        input_reads = sum(row.tally for row in input_rows) if input_rows else None
        if by_suffix[".counts.txt"] and by_suffix[".counts.txt.summary"]:
            counted_reads = sum(
                row.tally
                for row in by_suffix[".counts.txt"] + by_suffix[".counts.txt.summary"]
                if row.feature != "QC_featureCount_assigned"
            )
        else:
            counted_reads = (
                sum(row.tally for row in by_suffix[".htseq.txt"])
                if by_suffix[".htseq.txt"]
                else None
            )
        status = (
            "no_aligner"
            if input_reads is None
            else (
                "no_counter"
                if counted_reads is None
                else "ok" if input_reads == counted_reads else "mismatch"
            )
        )
        yield Row(
            chunk_name=chunk_name,
            input_reads=input_reads,
            counted_reads=counted_reads,
            status=status,
        )


def get_latest_attempts(chunk_counts):
    for rows in group_by(chunk_counts, "sample_name", "chunk_no").values():
        latest_attempt_id = max(row.attempt_id for row in rows)
        for row in {
            row.feature: row for row in rows if row.attempt_id == latest_attempt_id
        }.values():
            yield row.pick("sample_name", "chunk_no", "feature", "attempt_id", "tally")


def format_csv_lines(measures, kind):
    def escape_field(text):
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    samples = sorted(group_by(measures, "sample_name"))
    yield ",".join(["", *map(escape_field, samples)])
    for feature, rows in sorted(
        group_by([row for row in measures if row.kind == kind], "feature").items()
    ):
        counts = {row.sample_name: str(row.tally) for row in rows}
        yield ",".join(
            [escape_field(feature), *(counts.get(sample, "") for sample in samples)]
        )


def qc_summary(measures):
    summaries = []
    for sample, rows in group_by(measures, "sample_name").items():
        counts = {row.feature: row.tally for row in rows}
        gene_rows = [row for row in rows if row.kind == "gene"]
        total_counts, mito_counts = (
            sum(row.tally for row in gene_rows if row.feature.startswith(prefix))
            for prefix in ("", "MT-")
        )
        unique_reads = counts.get("QC_STAR_Uniquely_mapped_reads_number")
        input_reads = counts.get("QC_STAR_Number_of_input_reads")
        row = Row(
            sample_name=sample,
            total_counts=total_counts,
            genes_detected=sum(row.tally > 0 for row in gene_rows),
        )
        summaries.append(
            row.but(
                mito_share=mito_counts / total_counts if total_counts else None,
                unique_share=(
                    unique_reads / input_reads
                    if input_reads and unique_reads is not None
                    else None
                ),
            )
        )
    log_depths = [math.log(1 + row.total_counts) for row in summaries] or [0]
    median_log_depth = statistics.median(log_depths)
    threshold = median_log_depth - 3 * statistics.median(
        abs(log_depth - median_log_depth) for log_depth in log_depths
    )
    return [
        row.but(too_shallow=log_depth < threshold)
        for row, log_depth in zip(summaries, log_depths)
    ]


def get_consistent_labels(labels, column):
    """Map each sample with exactly one distinct non-null label to its (label, train/test split)."""
    labels_by_sample = {}
    for sample, rows in group_by(labels, "sample_name").items():
        if len(values := {getattr(row, column) for row in rows} - {None}) == 1:
            labels_by_sample[sample] = min(values), (
                "test" if any(row.held_out for row in rows) else "train"
            )
    return labels_by_sample


def area_under_curve(positives, negatives):
    positives, negatives = Counter(positives), Counter(negatives)
    u_statistic = sum(
        m * n * ((a > b) + (a == b) / 2)
        for a, m in positives.items()
        for b, n in negatives.items()
    )
    return (
        u_statistic / (positives.total() * negatives.total())
        if positives and negatives
        else None
    )


def find_marker_genes(cells, labels):
    cell_types = {
        sample: label
        for sample, (label, _) in get_consistent_labels(labels, "cell_type").items()
        if sample in cells
    }
    totals = {sample: cells[sample].total() for sample in cell_types}
    for gene in {gene for sample in cell_types for gene in +cells[sample]}:
        proportions = {
            sample: Fraction(cells[sample][gene], totals[sample])
            for sample in cell_types
        }
        for cell_type in set(cell_types.values()):
            in_group = {
                sample for sample in cell_types if cell_types[sample] == cell_type
            }
            counts = [cells[sample][gene] for sample in in_group]
            auc = area_under_curve(
                [proportions[sample] for sample in in_group],
                [proportions[sample] for sample in cell_types.keys() - in_group],
            )
            yield Row(
                cell_type=cell_type,
                gene=gene,
                cells=len(in_group),
                cells_detected=sum(map(bool, counts)),
                pooled_tally=sum(counts),
                auc=auc,
            )
