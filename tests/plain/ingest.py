"""Reference implementations of manifest and FASTQ parsing, download resolution and chunking."""

import re
from collections import Counter, defaultdict

from tests.plain.text import (
    Row,
    group_lines_by_file,
    group_by,
    is_safe,
    read_id,
    strip,
    tokens,
)


def manifest(lines, fastq_lines):
    available_files = {line.file_name for line in fastq_lines}
    seen_samples = set()
    rows = []
    for line in sorted(lines, key=lambda line: line.line_no):
        if not (file_names := tokens(line.line_text)):
            continue
        file_names = file_names if len(file_names) == 2 else file_names[:1]
        stem, dot, _ = file_names[0].removesuffix(".gz").rpartition(".")
        if not dot or not all(map(is_safe, file_names)):
            status = "bad_name"
        else:
            status = (
                "repeated"
                if stem in seen_samples
                else "ok" if available_files.issuperset(file_names) else "missing_file"
            )
            seen_samples.add(stem)
        file1, file2 = [*file_names, None][:2]
        rows.append(
            Row(
                line_no=line.line_no,
                sample_name=stem if dot else None,
                file1=file1,
                file2=file2,
                status=status,
            )
        )
    return rows


def record_status(header, seq, plus, qual):
    if not all((header, seq, plus, qual)):
        return "incomplete"
    if header[0] != "@" or plus[0] != "+":
        return "bad_marker"
    if set(seq) - set("ACGTNacgtn"):
        return "bad_bases"
    return (
        "ok"
        if len(qual) == len(seq) and all("!" <= character <= "~" for character in qual)
        else "bad_quality"
    )


def parse_fastq_records(lines):
    fields_by_record = defaultdict(lambda: [""] * 4)
    for line in lines:
        if line.line_no >= 1:
            fields_by_record[line.file_name, (line.line_no + 3) // 4][
                (line.line_no - 1) % 4
            ] = strip(line.line_text)
    return [
        Row(
            file_name=file_name,
            record_no=record_no,
            **dict(zip(("header", "seq", "plus", "qual"), fields)),
            status=record_status(*fields),
        )
        for (file_name, record_no), fields in sorted(fields_by_record.items())
        if any(fields)
    ]


def iter_sample_records(samples, records):
    records_by_file = group_by(records, "file_name")
    for sample in samples:
        if sample.status == "ok":
            yield sample, *(
                {record.record_no: record for record in records_by_file[file_name]}
                for file_name in (sample.file1, sample.file2)
            )


def split(samples, records, chunk_bytes):
    rows, line_counts = [], Counter()
    for sample, mate1_records, mate2_records in iter_sample_records(samples, records):
        byte_offset = 0
        for record_no in sorted(
            mate1_records.keys() & mate2_records.keys()
            if sample.file2
            else mate1_records
        ):
            mates = (
                [mate1_records[record_no], mate2_records[record_no]]
                if sample.file2
                else [mate1_records[record_no]]
            )
            text = "\t".join(
                field
                for mate in mates
                for field in (mate.header, mate.seq, mate.plus, mate.qual)
            )
            chunk_file = f"{sample.sample_name}_part{byte_offset // chunk_bytes}.{sample.file1.removesuffix('.gz').rsplit('.', 1)[1]}.gz"
            line_counts[chunk_file] += 1
            row = Row(
                chunk_file=chunk_file,
                line_no=line_counts[chunk_file],
                sample_name=sample.sample_name,
                record_no=record_no,
                line_text=text,
            )
            rows.append(row.but(chunk_no=byte_offset // chunk_bytes))
            byte_offset += len(text.encode()) + 1
    return rows


def build_chunk_manifest(fragments):
    return [
        rows[0].pick(
            "sample_name",
            "chunk_no",
            "chunk_file",
            first_record=rows[0].record_no,
            last_record=rows[-1].record_no,
            fragments=len(rows),
            size_bytes=sum(len(row.line_text.encode()) + 1 for row in rows),
            report_line=line_no,
        )
        for line_no, (_, rows) in enumerate(
            sorted(group_by(fragments, "chunk_file").items()), start=1
        )
    ]


def pairing_audit(samples, records):
    for sample, mate1_records, mate2_records in iter_sample_records(samples, records):
        if sample.file2:
            paired_record_nos = mate1_records.keys() & mate2_records.keys()
            id_mismatches = [
                record_no
                for record_no in paired_record_nos
                if read_id(mate1_records[record_no].header)
                != read_id(mate2_records[record_no].header)
            ]
            yield sample.pick(
                "sample_name",
                pairs=len(paired_record_nos),
                only_mate1=len(mate1_records) - len(paired_record_nos),
                only_mate2=len(mate2_records) - len(paired_record_nos),
                id_mismatches=len(id_mismatches),
                first_mismatch=min(id_mismatches, default=None),
            )


def pair_by_id(mate1_records, mate2_records):
    last_mate1_by_id = {read_id(record.header): record for record in mate1_records}
    return [
        (last_mate1_by_id[read_id(record.header)], record)
        for record in mate2_records
        if read_id(record.header) in last_mate1_by_id
    ]


def repair_pairs(samples, records):
    for sample, mate1_records, mate2_records in iter_sample_records(
        samples, [record for record in records if record.status == "ok"]
    ):
        for pair_no, (mate1, mate2) in enumerate(
            pair_by_id(mate1_records.values(), mate2_records.values()), start=1
        ):
            row = sample.pick(
                "sample_name", pair_no=pair_no, read_id=read_id(mate1.header)
            )
            yield row.but(
                record1=mate1.record_no,
                record2=mate2.record_no,
                seq1=mate1.seq,
                qual1=mate1.qual,
                seq2=mate2.seq,
                qual2=mate2.qual,
            )


def resolve_downloads(lines, archive, fastq_lines):
    line_counts = Counter(line.file_name for line in fastq_lines)
    for accession in sorted({strip(line.line_text) for line in lines} - {""}):
        digits = re.sub("[^0-9]", "", accession)
        folder = "/".join(
            [
                accession[:6],
                *([digits[6:].zfill(3)] if len(digits) > 6 else []),
                accession,
            ]
        )
        archive_files = {
            row.file_name
            for row in archive
            if row.folder == folder and len(digits) <= 9
        }
        file_names = sorted(
            name
            for name in archive_files
            if is_safe(name) and name.startswith(accession)
        )
        status = (
            "invalid"
            if len(digits) > 9
            else (
                "not_found"
                if not file_names
                else "too_many_files" if file_names[2:] else "ok"
            )
        )
        file1, file2 = [*file_names, None][:2] if status == "ok" else (None, None)
        lines_copied = (
            sum(line_counts[name] for name in file_names) if status == "ok" else None
        )
        yield Row(
            accession=accession,
            status=status,
            files=len(file_names),
            file1=file1,
            file2=file2,
            lines_copied=lines_copied,
        )


def check_chunks(lines):
    """Return the validation result for each chunk file, and all valid fragments with their `mates`."""
    results, fragments = [], []
    for file_name, rows in group_lines_by_file(lines).items():
        name_match = is_safe(file_name) and re.fullmatch(
            r"(.*)_part([0-9]{1,12})\.(fastq|fq)\.gz", file_name
        )
        rows = [
            row.but(fields=strip(row.line_text).split("\t"))
            for row in rows
            if strip(row.line_text)
        ]
        layout = (
            {4: "single", 8: "paired"}.get(len(rows[0].fields), "bad_layout")
            if rows
            else "empty"
        )
        result = Row(file_name=file_name, status=layout if name_match else "bad_name")
        result = result.but(
            sample_name=name_match[1] if name_match else None,
            chunk_no=int(name_match[2]) if name_match else None,
        )
        counts = Counter(bad_width=0, bad_reads=0, fragments=0)
        for row in rows if result.status in ("single", "paired") else []:
            mates = [
                row.fields[start : start + 4] for start in range(0, len(row.fields), 4)
            ]
            if len(row.fields) != len(rows[0].fields):
                counts["bad_width"] += 1
            elif any(record_status(*mate) != "ok" for mate in mates):
                counts["bad_reads"] += 1
            else:
                counts["fragments"] += 1
                mates = [
                    Row(header=header, seq=seq.upper(), plus=plus, qual=qual)
                    for header, seq, plus, qual in mates
                ]
                fragments.append(
                    row.but(
                        sample_name=result.sample_name,
                        read_id=read_id(row.fields[0]),
                        mates=mates,
                    )
                )
        results.append(result.but(total_lines=len(rows), **counts))
    return results, fragments


def export_fastq_lines(fragments):
    line_counts = Counter()
    for fragment in fragments:
        stem, extension = fragment.file_name.removesuffix(".gz").rsplit(".", 1)
        for mate_no, mate in enumerate(fragment.mates, start=1):
            fastq_file = (
                f"{stem}_{mate_no}.{extension}"
                if len(fragment.mates) == 2
                else f"{stem}.{extension}"
            )
            for text in (mate.header, mate.seq, mate.plus, mate.qual):
                line_counts[fastq_file] += 1
                yield Row(
                    fastq_file=fastq_file,
                    line_no=line_counts[fastq_file],
                    line_text=text,
                )
