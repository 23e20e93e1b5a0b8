"""Base-by-base reference implementations of read trimming and filtering."""

import math
from collections import Counter, defaultdict

from tests.plain.text import Row, decode_phred_scores

COMPLEMENTARY_PAIRS = {("A", "T"), ("T", "A"), ("C", "G"), ("G", "C")}


def cut(mate, start, stop):
    return mate.but(seq=mate.seq[start:stop], qual=mate.qual[start:stop])


def clip_adapters(mate, adapters):
    qualities = decode_phred_scores(mate.qual)
    for start in range(len(mate.seq)):
        for adapter in adapters:
            matches = [
                a == b != "N"
                for a, b in zip(mate.seq[start : start + len(adapter)], adapter)
            ]
            if (
                matches[:16].count(False) <= 2
                and sum(
                    6 if is_match else -q
                    for is_match, q in zip(matches, qualities[start:])
                )
                >= 100
            ):
                return cut(mate, 0, start)
    return mate


def detect_read_through(mate1, mate2, prefix1, prefix2):
    seq1 = prefix1 + mate1.seq
    seq2 = prefix2 + mate2.seq
    qualities1 = [999] * len(prefix1) + decode_phred_scores(mate1.qual)
    qualities2 = [999] * len(prefix2) + decode_phred_scores(mate2.qual)
    scores = []
    for insert_size in range(min(len(mate1.seq), len(mate2.seq))):
        total_length = insert_size + len(prefix1) + len(prefix2)
        aligned_positions = [
            (i, total_length - 1 - i)
            for i in range(min(total_length, len(seq1)))
            if total_length - 1 - i < len(seq2)
        ]
        scores.append(
            sum(
                (
                    6
                    if (seq1[i], seq2[j]) in COMPLEMENTARY_PAIRS
                    else -min(qualities1[i], qualities2[j])
                )
                for i, j in aligned_positions
            )
        )
    return (
        (scores.index(max(scores)), max(scores)) if max(scores) >= 300 else (None, None)
    )


def trim_start(mate, min_quality):
    return cut(
        mate,
        next(
            (
                i
                for i, q in enumerate(decode_phred_scores(mate.qual))
                if q >= min_quality
            ),
            len(mate.seq),
        ),
        None,
    )


def trim_end(mate, min_quality):
    return cut(
        mate,
        0,
        max(
            (
                i + 1
                for i, q in enumerate(decode_phred_scores(mate.qual))
                if q >= min_quality
            ),
            default=0,
        ),
    )


def sliding_window(mate, least=15):
    qualities = decode_phred_scores(mate.qual)
    low_quality_pos = next(
        (
            pos
            for pos in range(1, len(qualities) - 2)
            if sum(qualities[pos - 1 : pos + 3]) < 4 * least
        ),
        None,
    )
    if low_quality_pos == 1 or len(qualities) < 4:
        return cut(mate, 0, 0)
    return trim_end(
        cut(mate, 0, low_quality_pos + 2) if low_quality_pos else mate, least
    )


def quality_tail(mate):
    running_sum = 0
    max_sum = 0
    trim_pos = len(mate.seq)
    for pos, quality in reversed(list(enumerate(decode_phred_scores(mate.qual)))):
        running_sum += 20 - quality
        if running_sum < 0:
            break
        if running_sum > max_sum:
            max_sum, trim_pos = running_sum, pos
    return cut(mate, 0, trim_pos)


def sequence_complexity(seq):
    if len(seq) < 4:
        return 0.0
    entropies = []
    for start in range(0, len(seq), 32):
        window = seq[start : start + 64]
        kmer_counts = Counter(window[i : i + 3] for i in range(len(window) - 2))
        n = kmer_counts.total()
        entropies.append(
            -100
            * sum(count / n * math.log(count / n) for count in kmer_counts.values())
            / math.log(n)
        )
        if start + 64 >= len(seq):
            break
    return round(sum(entropies) / len(entropies), 6)


def trim_partial_adapter(mate, adapter):
    for start in range(len(mate.seq) if adapter else 0):
        matches = [
            a == b != "N"
            for a, b in zip(mate.seq[start : start + len(adapter)], adapter)
        ]
        if matches.count(False) <= len(matches) // 10:
            return cut(mate, 0, start)
    return mate


def crop(mate):
    mate = trim_end(cut(mate, 10, None), 25)
    return mate if len(mate.seq) >= 30 else cut(mate, 0, 0)


def detect_adapters(fragments, candidates):
    reads, detected_adapters = defaultdict(list), {}
    for fragment in fragments:
        for mate_no, mate in enumerate(fragment.mates, start=1):
            reads[fragment.sample_name, mate_no].append(mate.seq)
    for (sample, mate_no), seqs in reads.items():
        hits = {
            name: sum(adapter in seq for seq in seqs)
            for name, adapter in candidates.items()
        }
        best_name = max(hits, key=hits.get, default=None)
        row = Row(
            sample_name=sample,
            mate=mate_no,
            adapter_name=best_name,
            adapter=candidates.get(best_name),
        )
        detected_adapters[sample, mate_no] = row.but(
            hits=hits.get(best_name, 0), total_reads=len(seqs)
        )
    return detected_adapters


def adapter_recipe(fragments, adapters, min_end_quality=3, window=15, min_length=36):
    adapter_seqs = [
        seq for name, seq in adapters.items() if not name.startswith("Prefix")
    ]
    prefixes = adapters.get("Prefix/1", ""), adapters.get("Prefix/2", "")
    for fragment in fragments:
        mates = [
            trim_end(
                trim_start(clip_adapters(mate, adapter_seqs), min_end_quality),
                min_end_quality,
            )
            for mate in fragment.mates
        ]
        mates = [sliding_window(mate, window) for mate in mates]
        if all(len(mate.seq) >= min_length for mate in mates):
            if (
                len(mates) == 1
                or detect_read_through(*fragment.mates, *prefixes)[0] is None
            ):
                yield fragment.but(mates=mates)


def complexity_recipe(fragments, candidates):
    cropped = [
        fragment.but(mates=[crop(mate) for mate in fragment.mates])
        for fragment in fragments
    ]
    filtered = [
        fragment
        for fragment in cropped
        if all(sequence_complexity(mate.seq) >= 65 for mate in fragment.mates)
    ]
    detected_adapters = detect_adapters(filtered, candidates)
    for fragment in filtered:
        mates = [
            trim_partial_adapter(
                quality_tail(mate),
                detected_adapters[fragment.sample_name, mate_no].adapter,
            )
            for mate_no, mate in enumerate(fragment.mates, start=1)
        ]
        if all(len(mate.seq) >= 20 for mate in mates):
            yield fragment.but(mates=mates)


def compute_yield(fragments):
    qualities = [
        quality
        for fragment in fragments
        for mate in fragment.mates
        for quality in decode_phred_scores(mate.qual)
    ]
    return {
        "fragments": len(fragments),
        "bases": len(qualities),
        "q30_bases": sum(q >= 30 for q in qualities),
    }


def cycle_profile(fragments):
    calls_by_cycle = defaultdict(list)
    for fragment in fragments:
        for mate_no, mate in enumerate(fragment.mates, start=1):
            for cycle, base_call in enumerate(
                zip(decode_phred_scores(mate.qual), mate.seq), start=1
            ):
                calls_by_cycle[fragment.sample_name, mate_no, cycle].append(base_call)
    for (sample, mate_no, cycle), base_calls in calls_by_cycle.items():
        qualities, bases = zip(*sorted(base_calls))
        yield Row(
            sample_name=sample,
            mate=mate_no,
            cycle_no=cycle,
            bases=len(bases),
            gc_bases=bases.count("G") + bases.count("C"),
            n_bases=bases.count("N"),
            mean_quality=sum(qualities) / len(bases),
            median_quality=qualities[(len(bases) - 1) // 2],
        )
