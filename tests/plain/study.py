"""Expected output of each exact analysis for a study. Methods are named after the analyses they check."""

import math
import re
import statistics
from collections import Counter
from functools import cached_property, partial

import pyarrow.parquet as pq

from tests.plain import cleaning, counting, genome, ingest, measures
from tests.plain.text import Row, group_by, reverse_complement, runs, strip

LINE_KEY = ("file_name", "line_no")
HIT_COLUMNS = (
    *LINE_KEY,
    "mate",
    "hit",
    "contig",
    "pos",
    "strand",
    "cigar",
    "mismatches",
    "nh",
    "mapq",
)
FRAGMENT_KEY = ("sample_name", "read_id")
STRAND_SPECIFICITIES = (
    "NONE",
    "FIRST_READ_TRANSCRIPTION_STRAND",
    "SECOND_READ_TRANSCRIPTION_STRAND",
)


def mates_to_columns(mates):
    mate1, mate2 = [*mates, Row(seq=None, qual=None)][:2]
    return {
        "seq1": mate1.seq,
        "qual1": mate1.qual,
        "seq2": mate2.seq,
        "qual2": mate2.qual,
    }


def fragments_to_read_rows(fragments):
    return [
        fragment.pick(*LINE_KEY, *FRAGMENT_KEY, **mates_to_columns(fragment.mates))
        for fragment in fragments
    ]


def compute_sample_metrics(fragments, metrics_fn, *args, **extra_columns):
    for sample, rows in group_by(fragments, "sample_name").items():
        for feature, count in metrics_fn(rows, *args).items():
            yield Row(sample_name=sample, **extra_columns, feature=feature, tally=count)


class StudyTables:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]


class IngestReference(StudyTables):
    @cached_property
    def records(self):
        return ingest.parse_fastq_records(self.table("fastq_lines"))

    @cached_property
    def reads(self):
        return ingest.check_chunks(self.table("chunk_lines"))[1]

    @cached_property
    def all_reads(self):
        tables = ("chunk_lines", "donor_chunk_lines")
        return [
            read.but(source_table=name)
            for name in tables
            for read in ingest.check_chunks(self.table(name))[1]
        ]

    def read_manifest(self):
        return ingest.manifest(self.table("manifest_lines"), self.table("fastq_lines"))

    def read_fastq(self):
        return self.records

    def audit_mate_pairing(self):
        return ingest.pairing_audit(self.read_manifest(), self.records)

    def repair_mates_by_id(self):
        return ingest.repair_pairs(self.read_manifest(), self.records)

    def assign_chunks(self):
        return ingest.build_chunk_manifest(
            ingest.split(self.read_manifest(), self.records, 8192)
        )

    def split_fastq_job(self):
        rows = ingest.split(self.read_manifest(), self.records, 1 << 28)
        return [
            row.pick("chunk_file", "line_no", "sample_name", "record_no", "line_text")
            for row in rows
        ]

    def download_only_job(self):
        return list(
            ingest.resolve_downloads(
                self.table("accession_lines"),
                self.table("archive_files"),
                self.table("fastq_lines"),
            )
        )

    def download_and_split_job(self):
        resolved_runs = [run for run in self.download_only_job() if run.status == "ok"]
        lines = [
            Row(line_no=run.accession, line_text=f"{run.file1} {run.file2 or ''}")
            for run in resolved_runs
        ]
        samples = {
            row.sample_name: row
            for row in ingest.manifest(lines, self.table("fastq_lines"))
            if row.status == "ok"
        }
        for chunk in ingest.build_chunk_manifest(
            ingest.split(samples.values(), self.records, 1 << 28)
        ):
            sample = samples[chunk.sample_name]
            chunk = chunk.but(accession=sample.line_no, paired=sample.file2 is not None)
            yield chunk.pick(
                "chunk_file",
                "accession",
                "sample_name",
                "paired",
                "fragments",
                "size_bytes",
                "report_line",
            )

    def read_chunks(self):
        return fragments_to_read_rows(self.reads)

    def validate_chunks(self):
        return ingest.check_chunks(self.table("chunk_lines"))[0]

    def export_fastq(self):
        return ingest.export_fastq_lines(self.reads)


class AnnotationReference(StudyTables):
    @cached_property
    def fasta(self):
        return genome.parse_fasta_files(self.table("fasta_lines"))

    @cached_property
    def genome(self):
        return self.fasta["genome.fa"]

    @cached_property
    def exons(self):
        return list(genome.parse_gtf_exons(self.table("gtf_lines")))

    @cached_property
    def exons_at(self):
        return counting.index_exons_by_position(self.exons)

    @cached_property
    def models(self):
        return list(genome.transcripts(self.table("refflat_lines")))

    @cached_property
    def models_at(self):
        return counting.index_models_by_position(self.models)

    @cached_property
    def introns(self):
        return {
            (model.contig, *intron) for model in self.models for intron in model.introns
        }

    def read_fasta(self):
        return [
            Row(
                file_name=file_name,
                seq_name=seq_name,
                start_pos=start + 1,
                seq=bases[start : start + 1300],
                seq_length=len(bases),
            )
            for file_name, sequences in self.fasta.items()
            for seq_name, bases in sequences.items()
            for start in range(0, len(bases), 1000)
        ]

    def read_gtf(self):
        return self.exons

    def read_refflat(self):
        transcript_columns = (
            "gene",
            "transcript",
            "contig",
            "strand",
            "tx_start",
            "tx_end",
            "cds_start",
            "cds_end",
        )
        for model in self.models:
            for exon_no, (start, end) in enumerate(model.exons, start=1):
                yield model.but(exon_no=exon_no).pick(
                    "line_no",
                    "exon_no",
                    *transcript_columns,
                    exon_start=start,
                    exon_end=end,
                )

    def flatten_annotation(self):
        for contig in group_by(self.exons, "contig"):
            genes_by_position = {
                locus[1]: {exon.gene for exon in exons}
                for locus, exons in self.exons_at.items()
                if locus[0] == contig
            }
            for start, end, genes in runs(genes_by_position):
                yield from (
                    Row(
                        contig=contig,
                        start_pos=start,
                        gene=gene,
                        end_pos=end,
                        gene_count=len(genes),
                    )
                    for gene in genes
                )

    def build_seed_table(self):
        for kmer, loci in genome.build_kmer_index(self.genome).items():
            if len(loci) <= 50:
                yield from (
                    Row(contig=contig, pos=start + 1, kmer=kmer, occurrences=len(loci))
                    for contig, start in loci
                )

    def build_index_job(self):
        kmer_loci = genome.build_kmer_index(self.genome).values()
        spliced = list(genome.extract_spliced_sequences(self.models, self.genome))
        kmer_counts = Counter(contig for loci in kmer_loci for contig, _ in loci)
        unique_kmer_counts = Counter(loci[0][0] for loci in kmer_loci if len(loci) == 1)
        for contig in {
            *self.genome,
            *(row.contig for row in [*self.exons, *self.models]),
        }:
            length = len(self.genome.get(contig, ""))
            exons, models = (
                [row for row in rows if row.contig == contig]
                for rows in (self.exons, self.models)
            )
            yield Row(
                contig=contig,
                seq_length=length or None,
                words=kmer_counts[contig],
                unique_words=unique_kmer_counts[contig],
                genes=len({exon.gene for exon in exons}),
                transcripts=len(models),
                introns=len({intron for model in models for intron in model.introns}),
                transcript_bases=sum(
                    len(bases) for model, bases in spliced if model.contig == contig
                ),
                stray_exons=sum(exon.end_pos > length for exon in exons),
                stray_transcripts=sum(
                    any(end > length for _, end in model.exons) for model in models
                ),
            )

    def build_transcript_sequences(self):
        for model, bases in genome.extract_spliced_sequences(self.models, self.genome):
            seq = reverse_complement(bases) if model.strand == "-" else bases
            yield model.pick(
                "line_no", "gene", "transcript", seq=seq, seq_length=len(seq)
            )


class CleaningReference(IngestReference, AnnotationReference):
    @cached_property
    def survivors(self):
        return {
            "raw": self.reads,
            "adapters": list(
                cleaning.adapter_recipe(self.reads, self.fasta["adapters.fa"])
            ),
            "complexity": list(
                cleaning.complexity_recipe(self.reads, self.fasta["candidates.fa"])
            ),
        }

    def each_mate(self):
        for fragment in self.reads:
            for mate_no, mate in enumerate(fragment.mates, start=1):
                yield fragment.pick(
                    *LINE_KEY, "sample_name", mate=mate_no, seq=mate.seq, qual=mate.qual
                )

    def effect(self, trim_fn):
        for mate in self.each_mate():
            trimmed = trim_fn(mate)
            yield trimmed.pick(
                *LINE_KEY,
                "mate",
                "seq",
                "qual",
                removed=len(mate.seq) - len(trimmed.seq),
            )

    def clip_adapters(self):
        adapters = [
            bases
            for name, bases in self.fasta["adapters.fa"].items()
            if not name.startswith("Prefix")
        ]
        return self.effect(lambda mate: cleaning.clip_adapters(mate, adapters))

    def clip_read_through(self):
        prefixes = [
            self.fasta["adapters.fa"].get(name, "") for name in ("Prefix/1", "Prefix/2")
        ]
        for pair in filter(lambda fragment: len(fragment.mates) == 2, self.reads):
            insert_len, score = cleaning.detect_read_through(*pair.mates, *prefixes)
            mates = (
                [
                    cleaning.cut(mate, 0, length)
                    for mate, length in zip(pair.mates, (insert_len, 0))
                ]
                if score
                else pair.mates
            )
            yield pair.pick(
                *LINE_KEY, insert_len=insert_len, score=score, **mates_to_columns(mates)
            )

    def trim_ends(self):
        for mate in self.each_mate():
            start_trimmed = cleaning.trim_start(mate, 3)
            trimmed = cleaning.trim_end(start_trimmed, 3)
            trim_lengths = {
                "cut_start": len(mate.seq) - len(start_trimmed.seq),
                "cut_end": len(start_trimmed.seq) - len(trimmed.seq),
            }
            yield trimmed.pick(*LINE_KEY, "mate", "seq", "qual", **trim_lengths)

    def trim_sliding_window(self):
        return self.effect(cleaning.sliding_window)

    def trim_quality_tail(self):
        return self.effect(cleaning.quality_tail)

    def crop_and_route_pairs(self):
        outcomes = {
            (True, True): "both",
            (True, False): "r1_only",
            (False, True): "r2_only",
            (True,): "single",
        }
        for fragment in self.reads:
            mates = [cleaning.crop(mate) for mate in fragment.mates]
            outcome = outcomes.get(tuple(bool(mate.seq) for mate in mates), "dropped")
            yield fragment.pick(
                *LINE_KEY, "sample_name", outcome=outcome, **mates_to_columns(mates)
            )

    def filter_low_complexity(self):
        for mate in self.each_mate():
            score = cleaning.sequence_complexity(mate.seq)
            yield mate.pick(*LINE_KEY, "mate", score=score, passed=score >= 65)

    def detect_adapter(self):
        return cleaning.detect_adapters(
            self.reads, self.fasta["candidates.fa"]
        ).values()

    def trim_adapter_3p(self):
        detected = cleaning.detect_adapters(self.reads, self.fasta["candidates.fa"])
        return self.effect(
            lambda mate: cleaning.trim_partial_adapter(
                mate, detected[mate.sample_name, mate.mate].adapter
            )
        )

    def clean_adapters_job(self):
        return fragments_to_read_rows(self.survivors["adapters"])

    def clean_complexity_job(self):
        return fragments_to_read_rows(self.survivors["complexity"])

    def compare_cleaning_recipes(self):
        for recipe, other_recipe in (
            ("raw", "raw"),
            ("adapters", "complexity"),
            ("complexity", "adapters"),
        ):
            reads_by_sample, other_reads = group_by(
                self.survivors[recipe], "sample_name"
            ), group_by(self.survivors[other_recipe], *LINE_KEY)
            for sample in group_by(self.reads, "sample_name"):
                exclusive_count = sum(
                    (read.file_name, read.line_no) not in other_reads
                    for read in reads_by_sample[sample]
                )
                yield Row(
                    sample_name=sample,
                    recipe=recipe,
                    **cleaning.compute_yield(reads_by_sample[sample]),
                    only_here=exclusive_count,
                )

    def cycle_quality_profile(self):
        return cleaning.cycle_profile(self.reads)

    def hourly_yield(self):
        reads_with_hour = [
            read.but(hour=read.written_at.replace(minute=0, second=0, microsecond=0))
            for read in self.reads
            if read.written_at
        ]
        for (sample, hour), rows in group_by(
            reads_with_hour, "sample_name", "hour"
        ).items():
            yield Row(
                sample_name=sample,
                hour_start=hour,
                chunks=len(group_by(rows, "file_name")),
                **cleaning.compute_yield(rows),
            )


class AlignmentReference(IngestReference, AnnotationReference):
    def hits_on_genome(self, reads, introns):
        max_read_length = max(
            (len(mate.seq) for read in reads for mate in read.mates), default=1
        )
        return list(
            genome.align(
                reads, genome.GenomeAligner(self.genome, introns, max_read_length)
            )
        )

    @cached_property
    def genome_hits(self):
        return self.hits_on_genome(self.reads, self.introns)

    @cached_property
    def transcript_hits(self):
        return list(
            genome.align(self.reads, genome.TranscriptAligner(self.genome, self.models))
        )

    def align_genome(self):
        return [hit.pick(*HIT_COLUMNS) for hit in self.genome_hits]

    def align_transcriptome(self):
        return [hit.pick(*HIT_COLUMNS) for hit in self.transcript_hits]

    def align_two_pass(self):
        unique_records = counting.hits_to_records(
            hit for hit in self.genome_hits if hit.nh == 1
        )
        junction_support = Counter(
            gap
            for record in unique_records
            for gap in counting.with_geometry(record).gaps
        )
        introns = self.introns | {
            gap for gap, mate_count in junction_support.items() if mate_count >= 2
        }
        return [
            hit.pick(*HIT_COLUMNS) for hit in self.hits_on_genome(self.reads, introns)
        ]

    def align_to_sam_job(self):
        reads = {(read.file_name, read.line_no): read for read in self.reads}
        primary_hits = {
            (hit.file_name, hit.line_no, hit.mate): hit
            for hit in self.genome_hits
            if hit.hit == 1
        }

        def sort_key(hit):
            return (
                hit.pos is None,
                hit.contig or "*",
                hit.pos or 0,
                f"{hit.file_name}:{hit.line_no}",
                hit.mate,
                hit.hit,
            )

        for hits in group_by(
            sorted(self.genome_hits, key=sort_key), "sample_name"
        ).values():
            for record_no, hit in enumerate(hits, start=1):
                mate = reads[hit.file_name, hit.line_no].mates[hit.mate - 1]
                is_reverse = hit.strand == "-"
                mate_hit = primary_hits.get(
                    (hit.file_name, hit.line_no, 3 - hit.mate),
                    Row(contig=None, pos=None, strand=None),
                )
                pair_flags = (
                    1
                    + 64 * hit.mate
                    + 8 * (mate_hit.pos is None)
                    + 32 * (mate_hit.strand == "-")
                )
                yield hit.pick(
                    "sample_name",
                    record_no=record_no,
                    read_name=sort_key(hit)[3],
                    flag=4 * (hit.pos is None)
                    + 16 * is_reverse
                    + 256 * (hit.hit > 1)
                    + pair_flags * hit.paired,
                    contig=hit.contig or "*",
                    pos=hit.pos or 0,
                    mapq=hit.mapq,
                    cigar=hit.cigar or "*",
                    mate_contig=mate_hit.contig or "*",
                    mate_pos=mate_hit.pos or 0,
                    seq=reverse_complement(mate.seq) if is_reverse else mate.seq,
                    qual=mate.qual[::-1] if is_reverse else mate.qual,
                    nh=hit.nh,
                    hit=hit.hit,
                )

    def compare_aligners(self):
        transcript_hits_by_mate = group_by(self.transcript_hits, *LINE_KEY, "mate")
        comparisons = []
        for key, hits in group_by(self.genome_hits, *LINE_KEY, "mate").items():
            genome_result, transcriptome_result = (
                {0: "unmapped", 1: "unique", 11: "too_many"}.get(rows[0].nh, "multiple")
                for rows in (hits, transcript_hits_by_mate[key])
            )
            alignments = [
                {
                    (row.contig, row.pos, row.strand, row.cigar)
                    for row in rows
                    if row.pos
                }
                for rows in (hits, transcript_hits_by_mate[key])
            ]
            comparisons.append(
                hits[0].pick(
                    "sample_name",
                    genome_result=genome_result,
                    transcriptome_result=transcriptome_result,
                    same=bool(alignments[0] & alignments[1]),
                )
            )
        key = ("sample_name", "genome_result", "transcriptome_result")
        return [
            rows[0].pick(
                *key, mates=len(rows), same_placement=sum(row.same for row in rows)
            )
            for rows in group_by(comparisons, *key).values()
        ]

    def gene_rows(self, fragments, assign_fn):
        def count_by_gene(rows):
            counts = Counter(assign_fn(row, self.exons_at)[1] for row in rows)
            return {exon.gene: counts[exon.gene] for exon in self.exons}

        return compute_sample_metrics(fragments, count_by_gene, kind="gene")

    def genome_measures(
        self, hits, min_overlap=1, ribosomal=None, specificity="NONE", ignored=None
    ):
        fragments = list(counting.build_fragments(counting.hits_to_records(hits)))
        regions = counting.index_regions_by_position(self.models, ribosomal or [])
        region_classes = ("ribosomal", "coding", "utr", "intronic", "intergenic")[
            ribosomal is None :
        ]
        yield from self.gene_rows(
            fragments, partial(counting.by_overlap, min_overlap=min_overlap)
        )
        for metrics_spec in (
            (counting.mapping_metrics,),
            (counting.splice_metrics, self.genome, self.introns),
            (counting.overlap_metrics, self.exons_at, min_overlap),
            (counting.region_metrics, regions, region_classes),
            (counting.strand_metrics, self.models_at, specificity, ignored),
        ):
            yield from compute_sample_metrics(fragments, *metrics_spec, kind="qc")

    def quantify_genome_job(self):
        return self.genome_measures(self.genome_hits)

    def analyse_from_index_job(self):
        cleaned = list(
            cleaning.adapter_recipe(self.reads, self.fasta["adapters.fa"], 10, 20, 40)
        )
        ribosomal = [exon for exon in self.exons if exon.gene_type == "rRNA"]
        return self.genome_measures(
            self.hits_on_genome(cleaned, self.introns),
            10,
            ribosomal,
            STRAND_SPECIFICITIES[1],
            "chrM",
        )

    def quantify_transcriptome_job(self):
        fragments = list(
            counting.build_fragments(counting.hits_to_records(self.transcript_hits))
        )
        yield from self.gene_rows(fragments, counting.by_sets)
        yield from compute_sample_metrics(
            fragments, counting.concordance_metrics, kind="qc"
        )
        yield from compute_sample_metrics(
            fragments, counting.set_metrics, self.exons_at, kind="qc"
        )

    def fastq_to_matrix_job(self):
        reads = ingest.check_chunks(
            [row.but(file_name=row.chunk_file) for row in self.split_fastq_job()]
        )[1]
        cleaned = list(cleaning.adapter_recipe(reads, self.fasta["adapters.fa"]))
        return self.genome_measures(self.hits_on_genome(cleaned, self.introns))


class CountingReference(AlignmentReference):
    @cached_property
    def fragments(self):
        return list(counting.build_fragments(self.read_sam()))

    @cached_property
    def unique(self):
        return [fragment for fragment in self.fragments if fragment.unique]

    def read_sam(self):
        return counting.parse_sam_records(self.table("sam_lines"))

    def mark_duplicates_job(self):
        sam_lines = {
            (row.file_name, row.line_no): strip(row.line_text)
            for row in self.table("sam_lines")
        }

        def unclipped_start_key(record):
            clip_ops = re.search(
                r"(\d+[SH])*$" if record.strand == "-" else r"^(\d+[SH])*", record.cigar
            )[0]
            clipped_length = sum(
                length for length, _ in counting.parse_cigar_operations(clip_ops, "SH")
            )
            position = (
                record.end + clipped_length
                if record.strand == "-"
                else record.pos - clipped_length
            )
            return record.mate, record.contig, record.strand, position

        def quality_sort_key(fragment):
            quals = [
                sam_lines[record.file_name, record.line_no].split("\t")[10]
                for record in fragment.mapped
            ]
            return (
                -sum(ord(char) - 33 for qual in quals if qual != "*" for char in qual),
                fragment.read_id,
            )

        keyed_fragments = [
            fragment.but(signature=frozenset(map(unclipped_start_key, fragment.mapped)))
            for fragment in self.unique
        ]
        duplicate_info = {}
        for copies in group_by(keyed_fragments, "sample_name", "signature").values():
            group_info = min(copies, key=quality_sort_key).read_id, len(copies)
            duplicate_info |= {
                (fragment.sample_name, fragment.read_id): group_info
                for fragment in copies
            }
        for record in self.read_sam():
            representative_id, copies = duplicate_info.get(
                (record.sample_name, record.read_id), (None, None)
            )
            flag = (
                record.flag & ~1024
                if representative_id in (None, record.read_id)
                else record.flag | 1024
            )
            yield record.pick(
                *LINE_KEY,
                *FRAGMENT_KEY,
                flag=flag,
                keeper_id=representative_id,
                copies=copies,
            )

    def count_splice_states(self):
        states = []
        for fragment in self.unique:
            covered = [locus for record in fragment.mapped for locus in record.covered]
            enclosing_models = [
                model
                for model in self.models
                if all(
                    contig == model.contig and model.tx_start <= pos <= model.tx_end
                    for contig, pos in covered
                )
            ]
            if len({model.gene for model in enclosing_models}) == 1:
                exonic = {
                    set(model.positions).issuperset(pos for _, pos in covered)
                    for model in enclosing_models
                }
                states.append(
                    fragment.pick(
                        "sample_name", gene=enclosing_models[0].gene, exonic=exonic
                    )
                )
        exonic_by_state = {
            "spliced": {True},
            "unspliced": {False},
            "ambiguous": {True, False},
        }
        for rows in group_by(states, "sample_name", "gene").values():
            counts = {
                state: sum(row.exonic == exonic for row in rows)
                for state, exonic in exonic_by_state.items()
            }
            yield rows[0].pick("sample_name", "gene", **counts)

    def pair_alignments(self):
        return [row for row in map(counting.pairing, self.fragments) if row.pair_class]

    def concordance_metrics(self):
        return compute_sample_metrics(self.fragments, counting.concordance_metrics)

    def mapping_metrics(self):
        return compute_sample_metrics(self.fragments, counting.mapping_metrics)

    def splice_junction_table(self):
        return counting.junctions(self.fragments, self.genome, self.introns)

    def splice_metrics(self):
        return compute_sample_metrics(
            self.fragments, counting.splice_metrics, self.genome, self.introns
        )

    def assign_by_overlap(self):
        for fragment in self.fragments:
            status, gene = counting.by_overlap(fragment, self.exons_at)
            yield fragment.pick(*FRAGMENT_KEY, status=status, gene=gene)

    def assign_by_set_mode(self, modes=counting.OVERLAP_MODES):
        for fragment in self.fragments:
            for mode in modes:
                status, gene = counting.by_sets(fragment, self.exons_at, mode)
                yield fragment.pick(
                    *FRAGMENT_KEY, set_mode=mode, status=status, gene=gene
                )

    def assignment_metrics(self):
        yield from compute_sample_metrics(
            self.fragments, counting.overlap_metrics, self.exons_at
        )
        yield from compute_sample_metrics(
            self.fragments, counting.set_metrics, self.exons_at
        )

    def compare_counters(self):
        comparisons = [
            overlap_row.pick(
                "sample_name",
                overlap_status=overlap_row.status,
                union_status=union_row.status,
                same=overlap_row.gene is not None
                and overlap_row.gene == union_row.gene,
            )
            for overlap_row, union_row in zip(
                self.assign_by_overlap(), self.assign_by_set_mode(["union"])
            )
        ]
        key = ("sample_name", "overlap_status", "union_status")
        return [
            rows[0].pick(
                *key, fragments=len(rows), same_gene=sum(row.same for row in rows)
            )
            for rows in group_by(comparisons, *key).values()
        ]

    def count_genes(self):
        groups = group_by(self.assign_by_overlap(), "sample_name", "gene").values()
        return [
            rows[0].pick("sample_name", "gene", tally=len(rows))
            for rows in groups
            if rows[0].gene
        ]

    def count_alignments_job(self):
        yield from self.gene_rows(self.fragments, counting.by_overlap)
        yield from compute_sample_metrics(
            self.fragments, counting.mapping_metrics, kind="qc"
        )
        yield from compute_sample_metrics(
            self.fragments, counting.overlap_metrics, self.exons_at, kind="qc"
        )

    def count_exons(self):
        key = ("gene", "contig", "start_pos", "end_pos")
        counts = Counter()
        for fragment in self.unique:
            overlapping_exons = [
                exon
                for record in fragment.mapped
                for locus in record.covered
                for exon in self.exons_at.get(locus, ())
            ]
            counts.update(
                (fragment.sample_name, exon)
                for exon in group_by(overlapping_exons, *key)
            )
        return [
            Row(sample_name=sample, **dict(zip(key, exon)), fragments=count)
            for (sample, exon), count in counts.items()
        ]

    def base_region_metrics(self):
        regions = counting.index_regions_by_position(
            self.models, [exon for exon in self.exons if exon.gene_type == "rRNA"]
        )
        return compute_sample_metrics(self.fragments, counting.region_metrics, regions)

    def strand_metrics(self):
        for specificity in STRAND_SPECIFICITIES:
            yield from compute_sample_metrics(
                self.fragments,
                counting.strand_metrics,
                self.models_at,
                specificity,
                "chrM",
                specificity=specificity,
            )

    def gene_body_coverage(self):
        return counting.compute_gene_body_coverage(self.fragments, self.models)

    def coverage_depth(self):
        for contig, records in group_by(
            [record for fragment in self.unique for record in fragment.mapped], "contig"
        ).items():
            depths = Counter(
                position for record in records for _, position in record.covered
            )
            yield from (
                Row(contig=contig, start_pos=start, end_pos=end, depth=depth)
                for start, end, depth in runs(depths)
            )

    def rescue_multimappers(self):
        for sample, rows in group_by(self.fragments, "sample_name").items():
            gene_sets = [
                set().union(
                    *(
                        counting.find_overlapping_genes(record, self.exons_at)
                        for record in fragment.placed
                    )
                )
                for fragment in rows
            ]
            fragment_counts = Counter(
                (gene, len(genes) == 1) for genes in gene_sets for gene in genes
            )
            for gene, abundance in counting.estimate_abundances(
                gene_sets, lambda _: 1
            ).items():
                yield Row(
                    sample_name=sample,
                    gene=gene,
                    sole_fragments=fragment_counts[gene, True],
                    shared_fragments=fragment_counts[gene, False],
                    expected=abundance,
                )

    def estimate_isoforms(self):
        models = {model.line_no: model for model in self.models}
        for sample, rows in group_by(self.unique, "sample_name").items():
            compatibility_sets = [
                counting.find_compatible_models(fragment, self.models_at)
                for fragment in rows
            ]
            for model_id, abundance in counting.estimate_abundances(
                compatibility_sets, lambda model_id: len(models[model_id].positions)
            ).items():
                row = (
                    models[model_id]
                    .but(sample_name=sample)
                    .pick("sample_name", "line_no", "gene", "transcript")
                )
                yield row.but(
                    fitting_fragments=sum(
                        model_id in model_ids for model_ids in compatibility_sets
                    ),
                    expected=abundance,
                )

    def group_confusable_genes(self):
        return counting.build_gene_groups(
            self.fragments, self.exons_at, group_by(self.exons, "gene")
        )


class ReportsReference(StudyTables):
    @cached_property
    def figures(self):
        return list(measures.parse_report_metrics(self.table("tool_reports")))

    def figures_of(self, suffix, *extra_columns):
        return [
            row.pick("file_name", *extra_columns, "feature", "sample_name", "tally")
            for row in self.figures
            if row.ending == suffix
        ]

    def parse_aligner_logs(self):
        return self.figures_of(".Log.final.out")

    def parse_aligner_summaries(self):
        return self.figures_of(".hisat.txt")

    def parse_count_tables(self):
        return self.figures_of(".counts.txt")

    def parse_count_summaries(self):
        return self.figures_of(".counts.txt.summary")

    def parse_set_counts(self):
        return self.figures_of(".htseq.txt", "kind")

    def parse_rna_metrics(self):
        return self.figures_of(".RNA_Metrics")

    def audit_chunk_reports(self):
        return measures.audit_report_uploads(self.table("tool_reports"), self.figures)

    def merge_reports_job(self):
        key = ("sample_name", "kind", "feature")
        return [
            rows[0].pick(*key, tally=sum(row.tally for row in rows), reports=len(rows))
            for rows in group_by(self.figures, *key).values()
        ]


class CellsReference(AnnotationReference):
    @cached_property
    def usable_counts(self):
        rows = measures.get_latest_attempts(self.table("chunk_counts"))
        return group_by(
            [row for row in rows if row.tally is not None and row.tally >= 0],
            "sample_name",
            "feature",
        )

    @cached_property
    def samples(self):
        """Gene counts keyed by sample name."""
        gene_rows_by_sample = group_by(
            [row for row in self.merge_measures() if row.kind == "gene"], "sample_name"
        )
        return {
            sample: Counter({row.feature: row.tally for row in rows})
            for sample, rows in sorted(gene_rows_by_sample.items())
        }

    @cached_property
    def cells(self):
        return {
            sample: counts for sample, counts in self.samples.items() if counts.total()
        }

    def merge_measures(self):
        for rows in self.usable_counts.values():
            kind = "qc" if rows[0].feature.startswith("QC_") else "gene"
            yield rows[0].pick(
                "sample_name",
                "feature",
                kind=kind,
                tally=sum(row.tally for row in rows),
                chunks=len(rows),
            )

    def write_matrix_reports(self):
        for report, kind in (
            ("samples_expression.csv", "gene"),
            ("samples_qc_report.csv", "qc"),
        ):
            for line_no, text in enumerate(
                measures.format_csv_lines(list(self.merge_measures()), kind), start=1
            ):
                yield Row(report=report, line_no=line_no, line_text=text)

    def normalize_cpm(self):
        for sample, counts in self.samples.items():
            total = counts.total()
            for gene, count in counts.items():
                cpm = count / total * 1e6 if total else None
                yield Row(
                    sample_name=sample,
                    gene=gene,
                    tally=count,
                    cpm=cpm,
                    log_level=math.log(1 + cpm / 100) if total else None,
                )

    def normalize_tpm(self):
        gene_lengths = Counter(
            gene
            for exons in self.exons_at.values()
            for gene in {exon.gene for exon in exons}
        )
        for sample, counts in self.samples.items():
            rates = {
                gene: count / gene_lengths[gene]
                for gene, count in counts.items()
                if gene in gene_lengths
            }
            total = sum(rates.values())
            for gene, rate in rates.items():
                tpm = rate / total * 1e6 if total else None
                yield Row(
                    sample_name=sample,
                    gene=gene,
                    tally=counts[gene],
                    gene_length=gene_lengths[gene],
                    tpm=tpm,
                )

    def cell_qc_summary(self):
        return measures.qc_summary(self.merge_measures())

    def gene_variability(self):
        for gene, rows in group_by(
            [row for row in self.normalize_cpm() if row.tally], "gene"
        ).items():
            cpm_values = [row.cpm for row in rows] + [0.0] * (
                len(self.cells) - len(rows)
            )
            mean = statistics.fmean(cpm_values)
            variance = statistics.pvariance(cpm_values)
            yield Row(
                gene=gene,
                cells_detected=len(rows),
                mean_cpm=mean,
                variance_cpm=variance,
                dispersion=variance / mean,
            )

    def marker_genes(self):
        return measures.find_marker_genes(self.cells, self.table("cell_labels"))


class ExpectedResults(
    CleaningReference, CountingReference, ReportsReference, CellsReference
):
    """Combines all reference implementations for a single study."""
