"""Run a corpus job: python -m formcheck.llm <job> --data-dir <folder> [--save <folder>]."""

from formcheck.__main__ import build_parser, main
from formcheck.llm import (
    chat,
    clustering,
    decontamination,
    divergence,
    fingerprints,
    language,
    line_dedup,
    mixing,
    near_dedup,
    secret_scan,
    simhash,
    substring_dedup,
    url_filter,
)

JOBS = (
    url_filter.url_verdicts,
    language.language_predictions,
    line_dedup.deduplicated_lines,
    substring_dedup.repeated_passage_report,
    near_dedup.near_duplicate_report,
    simhash.simhash_groups,
    fingerprints.fingerprint_classes,
    secret_scan.secret_report,
    decontamination.benchmark_contamination,
    divergence.source_divergence,
    clustering.embedding_clusters,
    mixing.source_mix,
    chat.chat_format_report,
)

if __name__ == "__main__":
    main(parser=build_parser(JOBS, "formcheck.llm"))
