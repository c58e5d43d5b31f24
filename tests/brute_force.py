"""Brute-force reference implementations for job results that cannot be expressed in SQL."""


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        current = [i]
        for j, y in enumerate(b):
            current.append(
                min(previous[j] + (x != y), previous[j + 1] + 1, current[j] + 1)
            )
        previous = current
    return previous[-1]


def nearest_listed_names(submitted: set[str], listed: set[str]) -> list[tuple]:
    def normalize(name: str) -> str:
        return " ".join(word for word in name.lower().split(" ") if word)

    matches = []
    for name in submitted - listed:
        candidates = [
            other
            for other in listed
            if abs(len(normalize(other)) - len(normalize(name))) <= 1
        ]
        distances = sorted(
            (edit_distance(normalize(name), normalize(other)), other)
            for other in candidates
        )
        neighbors = [
            (other, distance) for distance, other in distances if distance <= 1
        ]
        matches.append(
            (name, *(neighbors[0] if neighbors else (None, None)), len(neighbors))
        )
    return matches


def greedy_cover(reports_by_check: dict[str, set], n_checks: int) -> list[tuple]:
    all_reports, covered, selected = set().union(*reports_by_check.values()), set(), []
    while len(selected) < n_checks and covered != all_reports:
        check = min(
            reports_by_check, key=lambda c: (-len(reports_by_check[c] - covered), c)
        )
        n_new = len(reports_by_check[check] - covered)
        covered |= reports_by_check[check]
        selected.append(
            (
                len(selected) + 1,
                check,
                n_new,
                len(covered),
                len(covered) / len(all_reports),
            )
        )
    return selected


def area_under_curve(scores_and_labels: list[tuple[float, bool | None]]) -> float:
    """Return the ROC AUC: the probability that a positive scores higher than a negative."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if label is False]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
