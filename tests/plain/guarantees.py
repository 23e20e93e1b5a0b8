"""Invariant and accuracy checks for the approximate and ML analyses. Each check is named after its analysis."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from os.path import commonprefix

import numpy as np
from pyspark.sql import SparkSession

from celltally.queries import genome as aligners
from tests.plain import cleaning, counting, genome, local, measures
from tests.plain.text import Row, group_by, reverse_complement

# Number of mates sampled for comparison with their optimal alignments on a large genome, where each takes a second.
MIN_EVALUATED_MATES = 12


def profiles(study):
    genes = sorted(
        {gene for gene_counts in study.samples.values() for gene in gene_counts}
    )
    counts = np.array(
        [[gene_counts[gene] for gene in genes] for gene_counts in study.cells.values()]
    ).reshape(len(study.cells), len(genes))
    return list(study.cells), np.log1p(counts / counts.sum(axis=1, keepdims=True) * 1e4)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def approx_library_complexity(rows, study):
    fragments_by_sample = group_by(study.unique, "sample_name")
    assert sorted(row.sample_name for row in rows) == sorted(fragments_by_sample)
    for row in rows:
        five_prime_ends = [
            {
                (r.mate, r.contig, r.strand, r.pos if r.strand == "+" else r.end)
                for r in fragment.mapped
            }
            for fragment in fragments_by_sample[row.sample_name]
        ]
        expected_molecules = len(set(map(frozenset, five_prime_ends)))
        assert 1 <= row.molecules <= row.fragments == len(five_prime_ends)
        assert abs(row.molecules - expected_molecules) <= max(
            2, 0.03 * expected_molecules
        )


def approx_frequent_kmers(rows, study):
    kmers = (
        mate.seq[i : i + 12]
        for fragment in study.reads
        for mate in fragment.mates
        for i in range(len(mate.seq) - 11)
    )
    counts = Counter(kmer for kmer in kmers if "N" not in kmer)
    total = counts.total()
    reported_kmers = {row.kmer for row in rows}
    assert len(reported_kmers) == len(rows)
    assert reported_kmers >= {
        kmer for kmer, count in counts.items() if count >= total / 5000
    }
    for row in rows:
        assert row.total_kmers == total
        assert (
            abs(row.occurrences - counts[row.kmer]) <= total / 10000 <= counts[row.kmer]
        )


def approx_pair_spans(rows, study):
    pairs_by_sample = group_by(
        [pair for pair in study.pair_alignments() if pair.concordant_hits == 1],
        "sample_name",
    )
    assert sorted((row.sample_name, row.pct) for row in rows) == [
        (name, pct) for name in sorted(pairs_by_sample) for pct in (5, 25, 50, 75, 95)
    ]
    for row in rows:
        spans = sorted(pair.min_span for pair in pairs_by_sample[row.sample_name])
        ranks = [rank for rank, span in enumerate(spans, start=1) if span == row.span]
        assert row.pairs == len(spans)
        assert any(
            abs(rank - row.pairs * row.pct / 100) <= row.pairs / 100 + 1
            for rank in ranks
        )


def downsample_saturation(rows, study):
    genes_by_sample = group_by(study.count_genes(), "sample_name")
    rows_by_sample = group_by(sorted(rows, key=lambda row: row.pct), "sample_name")
    assert rows_by_sample.keys() == genes_by_sample.keys()
    for sample, sample_rows in rows_by_sample.items():
        counts = [gene.tally for gene in genes_by_sample[sample]]
        assert [row.pct for row in sample_rows] == [10, 25, 50, 75, 100]
        assert (sample_rows[-1].kept, sample_rows[-1].genes_detected) == (
            sum(counts),
            len(counts),
        )
        for row, next_row in zip(sample_rows, sample_rows[1:]):
            fraction = row.pct / 100
            detection_probs = [1 - (1 - fraction) ** count for count in counts]
            assert (
                row.assigned == sum(counts)
                and row.kept <= next_row.kept
                and row.genes_detected <= next_row.genes_detected
            )
            assert (
                abs(row.kept - row.assigned * fraction)
                <= 6 * math.sqrt(row.assigned * fraction * (1 - fraction)) + 2
            )
            assert (
                abs(row.genes_detected - sum(detection_probs))
                <= 6 * math.sqrt(sum(p * (1 - p) for p in detection_probs)) + 2
            )


def approx_nearest_cells(rows, study):
    names, matrix = profiles(study)
    index = {name: i for i, name in enumerate(names)}
    matrix = normalize_rows(matrix)
    k = min(10, len(names) - 1)
    neighbours_by_cell = group_by(
        sorted(rows, key=lambda row: (-row.similarity, row.neighbour)), "sample_name"
    )
    correct_count = 0
    assert len(rows) == len(names) * k
    for name, neighbours in neighbours_by_cell.items():
        similarity = matrix @ matrix[index[name]]
        threshold = np.sort(np.delete(similarity, index[name]))[-k] - 0.01
        assert [row.neighbour_no for row in neighbours] == list(range(1, k + 1))
        assert len({row.neighbour for row in neighbours} - {name}) == k
        assert all(
            abs(row.similarity - similarity[index[row.neighbour]]) < 1e-9
            for row in neighbours
        )
        correct_count += sum(row.similarity >= threshold for row in neighbours)
    assert correct_count >= 0.8 * len(rows)


def principal_components(rows, study):
    names, matrix = profiles(study)
    num_components = min(10, matrix.shape[1], len(names) - 1)
    scores = {(row.sample_name, row.component): row.score for row in rows}
    assert len(rows) == len(names) * num_components
    if rows:
        centred = matrix - matrix.mean(axis=0)
        score_matrix = np.array(
            [
                [scores[name, component + 1] for component in range(num_components)]
                for name in names
            ]
        )
        sum_squares = (score_matrix**2).sum(axis=0)
        loadings = np.linalg.lstsq(
            centred, score_matrix[:, sum_squares > 1e-9], rcond=1e-9
        )[0]
        assert np.allclose(
            centred @ loadings, score_matrix[:, sum_squares > 1e-9], atol=1e-6
        )
        assert np.allclose(loadings.T @ loadings, np.eye(loadings.shape[1]), atol=1e-6)
        assert (np.diff(sum_squares) <= 1e-9).all()
        assert (
            sum_squares.cumsum()
            >= 0.99 * (np.linalg.svdvals(centred)[:num_components] ** 2).cumsum() - 1e-9
        ).all()


def cluster_cells(rows, study):
    names, matrix = profiles(study)
    rows = sorted(rows, key=lambda row: row.sample_name)
    assert [row.sample_name for row in rows] == names
    clusters = sorted(
        group_by(rows, "cluster_no").values(),
        key=lambda members: (-len(members), members[0].sample_name),
    )
    assert [members[0].cluster_no for members in clusters] == [1, 2, 3, 4, 5][
        : len(clusters)
    ]

    def between_cluster_sum_squares(labels):
        return sum(
            (labels == label).sum()
            * ((matrix[labels == label].mean(0) - matrix.mean(0)) ** 2).sum()
            for label in set(labels)
        )

    centroids, labels = matrix[:5].copy(), np.array([])
    for _ in range(10 if names else 0):
        labels = ((matrix[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for label in set(labels):
            centroids[label] = matrix[labels == label].mean(axis=0)
    assert (
        between_cluster_sum_squares(np.array([row.cluster_no for row in rows]))
        >= 0.8 * between_cluster_sum_squares(labels) - 1e-9
    )


def classify_cell_types(rows, study):
    names, matrix = profiles(study)
    labels = measures.get_consistent_labels(study.table("cell_labels"), "cell_type")
    cell_labels = [labels.get(name, (None, "unlabelled")) for name in names]
    cell_types = sorted({label for label, subset in cell_labels if subset == "train"})
    predictions = [None] * len(names)
    if cell_types:
        centroids = np.array(
            [
                matrix[[entry == (label, "train") for entry in cell_labels]].mean(
                    axis=0
                )
                for label in cell_types
            ]
        )
        predictions = [
            cell_types[i] for i in (matrix @ normalize_rows(centroids).T).argmax(axis=1)
        ]
    expected = [
        (name, subset, label)
        for name, (_, subset), label in zip(names, cell_labels, predictions)
    ]
    assert (
        sorted((row.sample_name, row.subset, row.predicted_type) for row in rows)
        == expected
    )


def predict_damaged_cells(rows, study):
    labels = measures.get_consistent_labels(study.table("cell_labels"), "damaged")
    mito_fractions = {
        row.sample_name: row.mito_share or 0 for row in study.cell_qc_summary()
    }
    assert sorted(row.sample_name for row in rows) == sorted(mito_fractions)
    assert all(
        0 <= row.risk <= 1
        and row.subset == labels.get(row.sample_name, (None, "unlabelled"))[1]
        for row in rows
    )
    rows_by_label = group_by(
        [row.but(label=labels.get(row.sample_name)) for row in rows], "label"
    )
    if all(
        len(rows_by_label[damaged, subset]) >= 10
        for damaged in (True, False)
        for subset in ("train", "test")
    ):
        test_groups = rows_by_label[True, "test"], rows_by_label[False, "test"]
        baseline_auc = measures.area_under_curve(
            *(
                [mito_fractions[row.sample_name] for row in group]
                for group in test_groups
            )
        )
        assert (
            measures.area_under_curve(
                *([row.risk for row in group] for group in test_groups)
            )
            >= baseline_auc - 0.03
        )


@cache
def local_hits(folder):
    """Collect the local aligner's output. Given these rows, downstream analyses can be checked exactly."""
    hits_df = aligners.align_with_indels(SparkSession.active(), folder)
    return [Row(**row) for row in hits_df.toArrow().to_pylist()]


def get_evaluation_groups(seq, optimal_aligner):
    """Yield the evaluation groups a sequence belongs to. Nearly all mates in each group must align optimally."""
    best_alignments = optimal_aligner.placements(seq)
    if best_alignments and cleaning.sequence_complexity(seq) >= 65:
        yield from ["all"] + ["several"] * (len(best_alignments) > 1) + ["long"] * (
            len(seq) > 250
        )
        for feature in (
            ("indels", "new_introns") if best_alignments[0].score < len(seq) - 3 else ()
        ):
            if all(
                alignment.score < best_alignments[0].score
                for alignment in optimal_aligner.placements(seq, **{feature: False})
            ):
                yield feature


def align_with_indels(rows, study):
    """Check that all alignments are valid and nearly all are optimal. Return the evaluated mate count per group."""
    key_columns = ("file_name", "line_no", "mate")
    hits_by_mate = group_by(rows, "source_table", *key_columns)
    loci_by_mate = defaultdict(set)
    mate_seqs = {
        (read.source_table, read.file_name, read.line_no, i + 1): (
            mate.seq,
            read.mates[i - 1].seq * (len(read.mates) - 1),
        )
        for read in study.all_reads
        for i, mate in enumerate(read.mates)
    }
    assert hits_by_mate.keys() == mate_seqs.keys()
    for mate_key, mate_hits in hits_by_mate.items():
        sorted_hits = sorted(
            mate_hits, key=lambda hit: (hit.contig, hit.pos, hit.strand, hit.cigar)
        )
        assert [hit.hit for hit in sorted_hits] == list(range(1, len(mate_hits) + 1))
        for hit in filter(lambda hit: hit.pos is not None, mate_hits):
            assert re.fullmatch("S?M([IDN]M)*S?", re.sub("[1-9][0-9]*", "", hit.cigar))
            assert (
                hit.pos >= 1
                and hit.nh == len(mate_hits)
                and hit.score >= local.MIN_SCORE
            )
            assert local.rescore_hit(
                mate_seqs[mate_key][0], hit, study.genome, study.introns
            ) == (hit.mismatches, hit.score)
            loci_by_mate[mate_key].update(
                counting.with_geometry(hit.but(flag=0)).covered
            )

    unique_hits = group_by(
        [hit for hit in study.genome_hits if hit.nh == 1], *key_columns
    )
    confident_hits = {
        ("chunk_lines", *mate_key): hit
        for mate_key, (hit,) in unique_hits.items()
        if local.rescore_hit(
            mate_seqs["chunk_lines", *mate_key][0], hit, study.genome, study.introns
        )[1]
        >= local.MIN_SCORE
    }
    overlapping_count = sum(
        bool(
            loci_by_mate[mate_key]
            & set(counting.with_geometry(hit.but(flag=0)).covered)
        )
        for mate_key, hit in confident_hits.items()
    )
    assert overlapping_count >= 0.98 * len(confident_hits)
    alignment_columns = (*key_columns, "contig", "pos", "strand", "cigar")
    exact_hits = group_by(
        [hit for hit in confident_hits.values() if not hit.mismatches],
        *alignment_columns,
    )
    assert len(exact_hits.keys() & group_by(rows, *alignment_columns)) >= 0.98 * len(
        exact_hits
    )

    optimal_aligner = local.OptimalAligner(study.genome, study.introns)
    evaluated_counts = Counter()
    correct_counts = Counter()
    for mate_key in sorted(mate_seqs)[
        :: len(mate_seqs) // MIN_EVALUATED_MATES + 1 if optimal_aligner.is_large else 1
    ]:
        hit, optimal_hits = hits_by_mate[mate_key][0], optimal_aligner.chosen(
            *mate_seqs[mate_key]
        )
        evaluated_counts.update(
            groups := list(
                get_evaluation_groups(mate_seqs[mate_key][0], optimal_aligner)
            )
        )
        if hit.nh == min(len(optimal_hits), 11) and (
            hit.pos is None or hit.score >= 0.95 * optimal_hits[0].score
        ):
            correct_counts.update(groups)
    assert all(
        correct_counts[group] >= 95 * count // 100
        for group, count in evaluated_counts.items()
    ), (correct_counts, evaluated_counts)
    return evaluated_counts


def analyse_study_job(rows, study):
    reads = group_by(study.all_reads, "source_table", "file_name", "line_no")
    hits = []
    for hit in local_hits(study.folder):
        (read,) = reads[hit.source_table, hit.file_name, hit.line_no]
        sample_hit = hit.but(
            file_name=(hit.source_table, hit.file_name), sample_name=read.sample_name
        )
        hits.append(
            sample_hit.but(
                read_len=len(read.mates[hit.mate - 1].seq), paired=len(read.mates) == 2
            )
        )
    assert Counter(map(repr, rows)) == Counter(map(repr, study.genome_measures(hits)))


def call_variants_job(rows, study):
    reads = group_by(study.all_reads, "source_table", "file_name", "line_no")
    fragments_by_variant = defaultdict(set)
    fragments_by_locus = defaultdict(set)
    for hit in local_hits(study.folder):
        if hit.source_table == "donor_chunk_lines" and hit.nh == 1:
            (read,), fragment_key = reads[
                hit.source_table, hit.file_name, hit.line_no
            ], (hit.file_name, hit.line_no)
            for variant in local.extract_variants(
                read.mates[hit.mate - 1], hit, study.genome[hit.contig]
            ):
                fragments_by_variant[read.sample_name, hit.contig, *variant].add(
                    fragment_key
                )
            for locus in counting.with_geometry(hit.but(flag=0)).covered:
                fragments_by_locus[read.sample_name, *locus].add(fragment_key)
    candidates = [
        (*variant, len(supporting), len(supporting | fragments_by_locus[variant[:3]]))
        for variant, supporting in fragments_by_variant.items()
    ]
    expected = [row for row in candidates if row[-2] >= max(2, row[-1] / 5)]
    assert sorted(tuple(vars(row).values()) for row in rows) == sorted(expected)


def discover_adapters(rows, study):
    """Check that each adapter starts with a 16-mer found after several distinct inserts.

    If one such 16-mer clearly dominates a library, that library's adapter must start with it.
    """
    strands = [
        orient(contig_seq)
        for contig_seq in study.genome.values()
        for orient in (str, reverse_complement)
    ]
    kmer_index = genome.build_kmer_index(dict(enumerate(strands)))
    pooled_insert_ends = defaultdict(set)
    libraries = group_by(study.each_mate(), "sample_name", "mate")
    insert_ends_by_library = defaultdict(lambda: defaultdict(set))
    for library, mates in libraries.items():
        for seq in {mate.seq for mate in mates}:
            ref_seqs = (
                strands[strand_no][start : start + len(seq)]
                for strand_no, start in kmer_index.get(seq[:16], ())
            )
            insert_size = max(
                (
                    len(commonprefix([seq.partition("N")[0], ref_seq]))
                    for ref_seq in ref_seqs
                ),
                default=0,
            )
            if insert_size >= 24 and re.fullmatch(
                "[ACGT]{16}", kmer := seq[insert_size : insert_size + 16]
            ):
                insert_ends_by_library[library][kmer].add(
                    seq[insert_size - 12 : insert_size]
                )
                pooled_insert_ends[kmer].add(seq[insert_size - 12 : insert_size])
    assert sorted((row.sample_name, row.mate) for row in rows) == sorted(libraries)
    for row in rows:
        seqs = [mate.seq for mate in libraries[row.sample_name, row.mate]]
        ranked_kmers = sorted(
            (len(insert_ends), kmer)
            for kmer, insert_ends in insert_ends_by_library[
                row.sample_name, row.mate
            ].items()
        )
        (second_count, _), (top_count, top_kmer) = [(0, ""), (0, ""), *ranked_kmers][
            -2:
        ]
        assert top_count < max(5, 2 * second_count) or row.adapter.startswith(top_kmer)
        assert row.total_reads == len(seqs) and row.hits == sum(
            (row.adapter or "-")[:16] in seq for seq in seqs
        )
        if row.adapter:
            assert re.fullmatch("[ACGT]{16,64}", row.adapter) and any(
                row.adapter in seq for seq in seqs
            )
            assert len(pooled_insert_ends[row.adapter[:16]]) >= 3


def assemble_transcripts(rows, study):
    """Check that assembled models are well formed and use only observed junctions.

    The fragment total must cover all fragments compatible with a known transcript whose junctions were all observed.
    """
    observed_junctions = {
        gap
        for fragment in study.unique
        for record in fragment.mapped
        for gap in record.gaps
    }
    known_transcripts = {
        (model.transcript, model.contig, tuple(model.exons)) for model in study.models
    }
    for row in rows:
        exons = tuple(
            zip(
                *(
                    map(int, text.split(","))
                    for text in (row.exon_starts, row.exon_ends)
                )
            )
        )
        assert all(1 <= start <= end for start, end in exons) and row.length == sum(
            end - start + 1 for start, end in exons
        )
        assert all(
            a[1] + 1 == b[0] or (row.contig, a[1] + 1, b[0] - 1) in observed_junctions
            for a, b in zip(exons, exons[1:])
        )
        assert (
            row.known_transcript is None
            or (row.known_transcript, row.contig, exons) in known_transcripts
        )
    supported_models = {
        model.line_no
        for model in study.models
        if all(
            (model.contig, *intron) in observed_junctions for intron in model.introns
        )
    }
    compatible_count = sum(
        bool(
            counting.find_compatible_models(fragment, study.models_at)
            & supported_models
        )
        for fragment in study.unique
    )
    assert len({row.transcript_id for row in rows}) == len(rows)
    assert (
        compatible_count
        <= round(sum(row.fragments for row in rows))
        <= len(study.unique)
    )
    assert not rows or math.isclose(sum(row.tpm for row in rows), 1e6)
