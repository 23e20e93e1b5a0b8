"""Generate a small study of edge-case rows. All names, sequences and malformed lines are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain.text import reverse_complement

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us", "UTC")
LINE_FIELDS = {"line_no": NUMBER, "line_text": TEXT}
FILE_LINE_FIELDS = {"file_name": TEXT, **LINE_FIELDS}
SCHEMAS = {
    "accession_lines": LINE_FIELDS,
    "archive_files": {"file_name": TEXT, "folder": TEXT, "published_at": TIME},
    "manifest_lines": LINE_FIELDS,
    "fastq_lines": FILE_LINE_FIELDS,
    "chunk_lines": {**FILE_LINE_FIELDS, "written_at": TIME},
    "sam_lines": FILE_LINE_FIELDS,
    "tool_reports": {
        "report_id": NUMBER,
        "file_name": TEXT,
        "written_at": TIME,
        "report_text": TEXT,
    },
    "chunk_counts": {
        "sample_name": TEXT,
        "chunk_no": NUMBER,
        "attempt_id": NUMBER,
        "feature": TEXT,
        "tally": NUMBER,
        "finished_at": TIME,
    },
    "cell_labels": {
        "sample_name": TEXT,
        "cell_type": TEXT,
        "damaged": pa.bool_(),
        "held_out": pa.bool_(),
    },
    "fasta_lines": FILE_LINE_FIELDS,
    "gtf_lines": LINE_FIELDS,
    "refflat_lines": LINE_FIELDS,
    "donor_chunk_lines": FILE_LINE_FIELDS,
}
START_TIME = datetime(2024, 3, 4, tzinfo=UTC)
ADAPTER_PREFIXES = ("GATCCTGTACAGGTTCAGA", "CTTAGCCTACAGGTTCAGAGT")

# (gene, contig, strand, exons). Covers overlapping, nested and adjacent features, and one gene name at two loci.
TRANSCRIPT_MODELS = [
    ("alpha", "chr1", "+", [(101, 260), (401, 520), (901, 1150)]),
    ("alpha", "chr1", "+", [(101, 260), (901, 1150)]),
    ("Alpha", "chr1", "-", [(1100, 1240), (1241, 1300), (1303, 1420)]),
    ("QC_LIKE", "chr1", "+", [(1990, 2100), (2300, 2305), (2500, 2700)]),
    ("0417", "chr1", "-", [(2550, 2620)]),
    ("a,b", "chr2", "+", [(3, 12), (60, 400)]),
    ("alpha", "chr2", "-", [(1000, 1160), (1400, 1500)]),
    ("MT-1", "chrM", "+", [(1, 200)]),
    ("beyond", "chrM", "+", [(220, 260), (290, 301)]),
    ("NA", "chrUn", "+", [(10, 100), (200, 300)]),
]


def write_study(folder, **tables):
    """Write the given tables to Parquet from lists of tuples. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        random.Random(1).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), f"{folder}/{name}.parquet"
        )
    return str(folder)


def number_lines(lines, *name, step=1):
    return [(*name, 1 + step * index, line) for index, line in enumerate(lines)]


def format_gtf_line(gene, contig, strand, start, end, extra_attributes=""):
    return f'{contig}\tx\texon\t{start}\t{end}\t.\t{strand}\t.\tgene_id "id;{gene}"; gene_name "{gene}";{extra_attributes}'


def format_refflat_line(gene, contig, strand, exons, name="t", coding=None):
    tx_start, tx_end = exons[0][0] - 1, exons[-1][1]
    exon_fields = [
        "".join(f"{start - 1}," for start, _ in exons),
        ",".join(str(end) for _, end in exons),
    ]
    return "\t".join(
        map(
            str,
            [
                gene,
                name,
                contig,
                strand,
                tx_start,
                tx_end,
                *(coding or (tx_end, tx_end)),
                len(exons),
                *exon_fields,
            ],
        )
    )


class EdgeCaseStudy:
    def __init__(self, seed=0):
        self.random = random.Random(seed)
        chr1 = list(self.bases(3300))
        chr2 = list(self.bases(2600))
        chr1[260:262], chr1[398:400], chr1[898:900] = "GT", "AG", "AG"
        chr1[1600:1610] = "N" * 10
        chr2[999:1159] = chr1[100:260]
        chr2[500:700] = "AC" * 100
        chr2[1700:2300] = self.bases(50) * 12
        palindrome_arm = self.bases(30)
        chr2[2400:2460] = palindrome_arm + reverse_complement(palindrome_arm)
        self.genome = {
            "chr1": "".join(chr1),
            "chr2": "".join(chr2),
            "chrM": self.bases(300),
            "tiny": "ACGTACGT",
        }
        self.adapters = [
            reverse_complement(prefix) + self.bases(12)
            for prefix in ADAPTER_PREFIXES[::-1]
        ]

    def write(self, folder):
        return write_study(
            folder, **{name: list(getattr(self, name)()) for name in SCHEMAS}
        )

    def bases(self, count):
        return "".join(self.random.choices("ACGT", k=count))

    def sometimes(self, probability):
        return self.random.random() < probability

    def time(self):
        return START_TIME + timedelta(
            hours=self.random.choice([0, 0.5, 1, 160, 168, 300])
        )

    def insert(self):
        _, contig, _, exons = self.random.choice(
            TRANSCRIPT_MODELS[:8] + [(None, "chr1", None, [(430, 500), (2800, 2900)])]
        )
        seq = "".join(self.genome[contig][start - 1 : end] for start, end in exons)
        seq = self.random.choice(
            [
                seq,
                seq,
                seq,
                self.genome[contig],
                self.genome["chr2"][2390:2470],
                "A" * 70,
            ]
        )
        size = min(len(seq), self.random.choice([20, 45, 60, 90, 140, 420]))
        start = self.random.choice(
            [0, len(seq) - size, *self.random.choices(range(len(seq) - size + 1), k=6)]
        )
        return (
            reverse_complement(seq[start : start + size])
            if self.sometimes(0.5)
            else seq[start : start + size]
        )

    def mates(self, read_no):
        insert = self.insert()
        for mate, (template, adapter) in enumerate(
            zip((insert, reverse_complement(insert)), self.adapters), start=1
        ):
            seq = list(
                (template + adapter + "G" * 9)[
                    : self.random.choice(
                        [3, 31, 32, 40, 47, 48, 60, 64, 65, 75, 75, 97, 400]
                    )
                ]
            )
            for _ in range(self.random.choice([0, 0, 0, 1, 2, 3])):
                seq[self.random.randrange(len(seq))] = self.random.choice("ACGTN")
            high_quality_length = self.random.choice(
                [len(seq), len(seq), self.random.randrange(len(seq))]
            )
            qual = self.random.choices(
                'III~@?5"', [9, 9, 9, 1, 1, 1, 1, 1], k=high_quality_length
            ) + self.random.choices("!#$0:I", k=len(seq) - high_quality_length)
            header = self.random.choice(
                [
                    f"@r{read_no}/{mate}",
                    f"@r{read_no} {mate}:é",
                    f"@r{read_no % 3}",
                    "@",
                ]
            )
            yield [
                header,
                "".join(seq).lower() if self.sometimes(0.1) else "".join(seq),
                self.random.choice(["+", "+r"]),
                "".join(qual),
            ]

    def spoil(self, fields):
        fields = list(fields)
        if self.sometimes(0.15):
            index = self.random.randrange(len(fields))
            fields[index] = self.random.choice(
                ["", "X" + fields[index], fields[index][1:], fields[index] + " ", " "]
            )
        return fields

    def pad(self, text):
        return self.random.choices(
            [text, text + "\r", f" \x0b{text}\x0c\t", None, " "], [30, 3, 2, 1, 1]
        )[0]

    def fasta_lines(self):
        lines = ["ACGT", ">", "ACGT", ">chr1 without bases"]
        for (name, seq), width in zip(self.genome.items(), (61, 2600, 7, 3)):
            seq = seq.replace("NNN", "Ré-").replace("ACG", "acg")
            lines += [
                f"> {name} note\r",
                None,
                *(
                    seq[start : start + width] + " "
                    for start in range(0, len(seq), width)
                ),
            ]
        yield from number_lines([*lines, ">chr2 again", "TTTT"], "genome.fa", step=3000)
        adapters = [
            ">Prefix/1",
            ADAPTER_PREFIXES[0],
            ">Prefix/2",
            ADAPTER_PREFIXES[1].lower(),
            ">short",
            "ACGTACGT",
            ">unknown",
            "N" + "AC" * 12,
        ]
        yield from number_lines(
            [
                *adapters,
                ">one",
                self.adapters[0][:9],
                self.adapters[0][9:],
                ">two",
                self.adapters[1],
            ],
            "adapters.fa",
        )
        candidates = [
            ">none",
            ">it's",
            "GGGGGGGGGGGGTT",
            ">one",
            self.adapters[0][:18],
            ">two",
            self.adapters[1][:18],
            ">one",
            "A",
        ]
        yield from number_lines(candidates, "candidates.fa")

    def gtf_lines(self):
        lines = [
            format_gtf_line(gene, contig, strand, *exon)
            for gene, contig, strand, exons in TRANSCRIPT_MODELS
            for exon in exons
        ]
        edge_cases = [
            format_gtf_line(
                "rrna",
                "chr1",
                ".",
                240,
                420,
                ' gene_type rRNA; gene_name "later"; transcript_id ""',
            ),
            format_gtf_line(
                "long", "chr2", "+", 1, 2500, ' transcript_id "open; gene_type "x"'
            )
            + "\r",
            format_gtf_line("", "chr1", "+", 1, 50),
            format_gtf_line("bad", "chr1", "?", 1, 50),
            format_gtf_line("bad", "chr1", "+", 0, 50),
            format_gtf_line("bad", "chr1", "+", 60, 50),
            format_gtf_line("bad", "chr1", "+", "+1", 10**12),
            format_gtf_line("far", "chr1", "+", 10**11, 10**11 + 9),
            format_gtf_line("bad", "chr1", "+", 1, 50).replace(
                "gene_name", "old_gene_name"
            ),
            format_gtf_line("bad", "chr1", "+", 1, 50).replace("exon", "CDS"),
            "#" + lines[0],
            lines[0][:15],
            None,
        ]
        return number_lines(lines + edge_cases)

    def refflat_lines(self):
        lines = [
            format_refflat_line(
                *model, coding=(model[3][0][0] + 5, model[3][-1][1] - 30)
            )
            for model in TRANSCRIPT_MODELS
        ]
        edge_cases = [
            lines[0] + "\r",
            format_refflat_line(*TRANSCRIPT_MODELS[0], name="twin"),
            format_refflat_line("overlapping", "chr1", "+", [(10, 50), (50, 90)]),
            format_refflat_line("falling", "chr1", "+", [(10, 20), (60, 70), (30, 80)]),
            format_refflat_line("hollow", "chr1", "+", [(10, 9)]),
            format_refflat_line("dot", "chr1", ".", [(10, 50)]),
            lines[1].replace("\t2\t", "\t3\t"),
            lines[1] + ",,",
            "#" + lines[2],
            None,
        ]
        return number_lines(lines + edge_cases)

    def manifest_lines(self):
        paired = [
            "R1234567_1.fastq.gz \tR1234567_2.fastq.gz\r",
            "a.b_1.fq a.b_2.fq",
            "a.b_1.fastq",
            "twice.fq twice.fq",
        ]
        edge_cases = [
            "007.fq.gz a.b_1.fq a.b_2.fq",
            "notes.txt",
            "blank.fq",
            "lost.fq a.b_2.fq",
            "lost.fastq",
            "_x.fq",
            "x.fq ../y",
            "nodot.gz",
        ]
        return number_lines([*paired, *edge_cases, "x.fq blank.fq", "", None])

    def fastq_lines(self):
        sample_files = (
            ["R1234567_1.fastq.gz", "R1234567_2.fastq.gz"],
            ["a.b_1.fq", "a.b_2.fq"],
            ["007.fq.gz"],
            ["twice.fq"],
            ["x.fq"],
        )
        for file_names in (*sample_files, ["notes.txt"], ["R12.fq"]):
            for read_no in range(40 * len(file_names)):
                for file_name, fields in zip(file_names, self.mates(read_no)):
                    for line_offset, text in enumerate(
                        [] if self.sometimes(0.05) else self.spoil(fields), start=1
                    ):
                        yield file_name, 4000 * read_no + line_offset, self.pad(text)
        yield from [
            ("blank.fq", 1, " "),
            ("x.fq", 0, "@before"),
            ("x.fq", -3, "@before"),
        ]

    def accession_lines(self):
        return number_lines(
            [
                "R1234567",
                " R1234567\r",
                "r1234567",
                "R12",
                "R1",
                "R123456789",
                "R1234567890",
                "R55",
                "../R1",
                "",
                None,
            ]
        )

    def archive_files(self):
        files_by_folder = {
            "R12345/007/R1234567": [
                "R1234567_2.fastq.gz",
                "R1234567_1.fastq.gz",
                "R1234567_1.fastq.gz",
                "R1234567 copy",
                "md5.txt",
            ],
            "R12/R12": ["R12.fq"],
            "R1/R1": ["R12.fq"],
            "R55/R55": ["R55.fq.gz"],
            "R12345/789/R123456789": [
                "R123456789.fq",
                "R123456789_1.fq",
                "R123456789_2.fq",
            ],
        }
        return [
            (file_name, folder, None)
            for folder, file_names in files_by_folder.items()
            for file_name in file_names
        ]

    def chunk_lines(self):
        mate_counts = {
            "p_1_part0.fastq.gz": 2,
            "p_1_part010.fq.gz": 2,
            "p_1_part2.fq.gz": 1,
            "0_part7.a_part1.fq.gz": 1,
            "q_part0.fq.gz": 2,
        }
        for file_name, mate_count in mate_counts.items():
            for read_no in range(70):
                fields = sum(list(self.mates(read_no))[:mate_count], [])
                text = (
                    self.pad("\t".join(self.spoil(fields)))
                    if read_no
                    else "\t".join(fields)
                )
                yield file_name, 2 + 1000 * read_no, text, (
                    None if self.sometimes(0.1) else self.time()
                )
            yield file_name, 1, None, None
        valid_line = "@r\tACGT\t+\tIIII"
        for file_name in (
            "z_part0.fq.gz.tmp",
            "_part0.fq.gz",
            "z z_part0.fq.gz",
            "z_part0.fq.gz\n",
            "z_part1234567890123.fq.gz",
        ):
            yield file_name, 1, valid_line, START_TIME
        yield from [
            ("z_part1.fq.gz", 1, "@r\tACGT", START_TIME),
            ("z_part1.fq.gz", 2, valid_line, START_TIME),
            ("z_part2.fq.gz", 1, "\t", START_TIME),
        ]
        yield "short_part0.fq.gz", 1, valid_line, START_TIME

    def donor_chunk_lines(self):
        """Yield overlapping read pairs from a donor with five variants. One file name also appears in `chunk_lines`."""
        chr1 = self.genome["chr1"]
        alt_base = reverse_complement(chr1[950])
        donor_seq = f"{chr1[100:170]}{chr1[174:260]}{chr1[400:460]}GAT{chr1[460:520]}{chr1[900:950]}{alt_base}{chr1[951:1150]}"
        donor_seq += (
            self.genome["chr2"][440:690]
            + self.genome["chr2"][694:760]
            + "TNT"
            + self.genome["chr2"][760:830]
        )
        for file_name, mate_count in (("q_part0.fq.gz", 2), ("donor_part0.fq.gz", 1)):
            for read_no in range(40):
                insert = donor_seq[self.random.randrange(len(donor_seq) - 40) :][
                    : self.random.choice([30, 90, 130, 400])
                ]
                fields = []
                for seq in (insert[:350], reverse_complement(insert)[:80])[:mate_count]:
                    fields += [
                        "@d",
                        seq,
                        "+",
                        "".join(self.random.choices("I54", [6, 1, 1], k=len(seq))),
                    ]
                yield file_name, 2 + 1000 * read_no, (
                    self.pad("\t".join(self.spoil(fields)))
                    if read_no
                    else "\t".join(fields)
                )
        yield "donor_part1.fq.gz.tmp", 1, "@r\tACGT\t+\tIIII"

    def sam_record(self, read_no, flag):
        _, contig, _, exons = (
            TRANSCRIPT_MODELS[read_no % len(TRANSCRIPT_MODELS)]
            if self.sometimes(0.8)
            else self.random.choice(TRANSCRIPT_MODELS)
        )
        pos = max(
            1,
            self.random.choice(self.random.choice(exons))
            + self.random.choice([-40, -39, -19, 0, 1, 15]),
        )
        cigar = self.random.choice(
            [
                "40M",
                "40M",
                "20M",
                "5S20M2I10M3H",
                "10=1X9=200D5M",
                "20M140N20M",
                "20M2N9M30N",
                "5M19960N5M",
            ]
        )
        if len(exons) > 1 and self.sometimes(0.25):
            pos = exons[-2][1] - 7
            cigar = f"8M{exons[-1][0] - exons[-2][1] - 1}N25M"
        if self.sometimes(0.08):
            contig, pos, cigar = self.random.choice(
                [
                    ("*", 5, "9M"),
                    (contig, 0, "9M"),
                    ("chr1", 10**11, "9M"),
                    *(
                        (contig, 5, invalid_cigar)
                        for invalid_cigar in ("*", "9S", "00M5M", "M", "5M5")
                    ),
                ]
            )
        flag |= sum(
            bit
            for bit, probability in ((4, 0.1), (16, 0.5), (512, 0.1), (1024, 0.1))
            if self.sometimes(probability)
        )
        tags = self.random.choices(
            [
                [],
                ["NH:i:1"],
                ["XNH:i:3", "NH:i:x", "NH:i:0"],
                ["NH:i:2", "NH:i:1"],
                ["NH:i:12"],
            ],
            [6, 6, 1, 1, 1],
        )[0]
        mapq = self.random.choice([60, 60, 255, 10, 9])
        return [
            *map(
                str,
                (
                    f"r{read_no}",
                    flag,
                    contig,
                    pos,
                    mapq,
                    cigar,
                    "=",
                    0,
                    0,
                    self.random.choice(["*", "ACGTé"]),
                    "*",
                ),
            ),
            *tags,
        ]

    def sam_lines(self):
        lines_by_file = {
            file_name: ["@HD\tVN:1.6"]
            for file_name in (
                "s.a_part0.sam",
                "s.a_part1.sam",
                "s.a.sam.gz",
                "01.sam",
                "nodot",
                "none.sam",
            )
        }
        for file_names in (list(lines_by_file)[:3], ["01.sam"], ["nodot"]):
            for read_no in range(90):
                flags = self.random.choice(
                    [
                        [0],
                        [0, 0],
                        [65, 129],
                        [65, 129],
                        [129],
                        [256],
                        [65, 129, 321, 385, 385],
                        [0, 2048, 256],
                    ]
                )
                for flag in flags:
                    lines_by_file[self.random.choice(file_names)].append(
                        self.pad("\t".join(self.spoil(self.sam_record(read_no, flag))))
                    )
        lines_by_file["dry.sam"] = ["r\t516\t*\t0\t0\t*\t*\t0\t0\tAC\tII\tNH:i:11"]
        lines_by_file["echo.sam"] = ["r\t256\tchr1\t120\t0\t9M\t*\t0\t0\t*\t*"]
        return [
            row
            for file_name, lines in lines_by_file.items()
            for row in number_lines(lines, file_name)
        ]

    def tool_reports(self):
        templates = {
            ".Log.final.out": (
                "  Number of input reads |\t{}\nNUMBER OF SPLICES: GT/AG\t {} \tx\n"
                "Uniquely mapped reads % |\t9\nNumber of splices: Total |"
            ),
            ".hisat.txt": (
                "{} reads; of these:\n  {} (9.5%) aligned 0 times\n7(1%)aligned 0 times\n"
                "95.0% rate\n12\n5  wide\n1.5 odd"
            ),
            ".counts.txt": "G 1\nGeneid\t3\nNA\tchr1\t{}\n0417 {}\nNA 2\nlonely\nQC_LIKE\t0",
            ".counts.txt.summary": "Status\t5\nAssigned\t{}\nUnassigned_NoFeatures\t{}\nstatus\t1\na\t1\t2",
            ".htseq.txt": "NA\t{}\n__no_feature_\t{}\nQC_HTSeq_no_feature 1\n___ 2\n_one 0\na b 3",
            ".RNA_Metrics": (
                " ##METRICS CLASS x\n\tPF_BASES\tutr_bases \tCODING_BASES\tIGNORED_READS\n\t{}\t{}\t\n"
                "## METRICS CLASS\nPF_BASES"
            ),
            ".txt": "NA\t{} {}",
        }
        for report_id in range(90):
            suffix = self.random.choice(list(templates))
            values = self.random.choices(
                ["0", "3", "3", "007", "NA", "-1", "1234567890123"], k=2
            )
            text = (
                templates[suffix]
                .format(*values)
                .replace("\n", self.random.choice(["\n", "\r\n"]))
            )
            chunk = self.random.choice(
                [
                    "c_part0",
                    "c_part1",
                    "c_part2.fq",
                    "C_part0",
                    "d",
                    "e_part1.x_part2",
                    f"f_part{report_id}",
                ]
            )
            yield from [
                (report_id, chunk + suffix, self.time(), self.pad(text))
            ] * self.random.choice([1, 1, 2])

    def chunk_counts(self):
        genes = sorted({model[0] for model in TRANSCRIPT_MODELS}) + [
            'say "x"',
            "two\nlines",
            "é",
            "é",
            " padded",
            "\U0001f9ec",
            "Ａ",
            "",
        ]
        features = [
            *genes,
            "QC_STAR_Number_of_input_reads",
            "QC_STAR_Uniquely_mapped_reads_number",
        ]
        for cell_index, sample in enumerate(
            [*(f"c{i}" for i in range(26)), "C1", "007", 'a,"b"', "line\r\nend"]
        ):
            for chunk, attempt in self.random.sample(
                [(0, 1), (0, 2), (1, 5), (2, 0), (-1, 3)], 3
            ):
                for feature_index, feature in enumerate(features):
                    count = (
                        self.random.choice([None, -1, 0, 1, 2, 2, 4, 4])
                        if feature_index % 3 != cell_index % 3
                        else self.random.randrange(9, 30)
                    )
                    yield from [
                        (sample, chunk, attempt, feature, count, self.time())
                    ] * self.random.choice([0, 1, 1, 1, 2])
        yield from [
            ("empty", 0, 1, "unseen", 0, START_TIME),
            ("metrics", 0, 1, features[-1], 5, START_TIME),
            ("void", 0, 1, "NA", None, START_TIME),
        ]
        yield from [(f"copy{i}", 0, 1, "NA", i, START_TIME) for i in (1, 2, 3)]

    def cell_labels(self):
        rows = [
            (
                f"c{cell_index}",
                ["T", "t", "it's"][cell_index % 3],
                cell_index % 3 == 2,
                self.random.choice([True, False, False, None]),
            )
            for cell_index in range(24)
        ]
        edge_cases = [
            ("c0", "t", None, False),
            ("c1", None, True, True),
            ("empty", "T", True, False),
            ("gone", "X", False, False),
        ]
        return [
            *rows,
            rows[5],
            *edge_cases,
            ("copy1", "T", None, None),
            ("copy2", "t", False, False),
        ]
