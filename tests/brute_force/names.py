import re
import unicodedata
from collections import Counter
from functools import cache
from itertools import combinations, product

from bankweave.domain import REGISTRY_MARKER, REPORTED_MARKER
from bankweave.functions.numbers import COUNT_FORMAT


def score(a, b):
    """Return the 0-100 similarity of two strings, using the standard longest common subsequence (LCS) table."""
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(row[-1], prev_row[j + 1])
            )
    return 200 * row[-1] / (len(a) + len(b)) if a or b else 100.0


@cache
def _letters(name):
    return frozenset(
        (char, n) for char, count in Counter(name).items() for n in range(count)
    )


@cache
def passing_score(a, b, threshold=90):
    """Return the score if it meets the threshold, else 0. Skip the LCS for names that share too few characters."""
    if (
        not a
        or not b
        or 200 * len(_letters(a) & _letters(b)) < threshold * (len(a) + len(b))
    ):
        return 0
    similarity = score(a, b)
    return similarity if similarity >= threshold else 0


def find_best_match(name, rows, name_column="banco_ds_nome", key_column="banco_id"):
    """Return the best-matching row and its score, or ``(None, None)`` if no row matches."""
    candidates = [
        (row, similarity)
        for row in rows
        if (similarity := passing_score(name, row[name_column]))
    ]
    return min(
        candidates,
        key=lambda pair: (-pair[1], pair[0][name_column], pair[0][key_column]),
        default=(None, None),
    )


def clean(name, marker=REPORTED_MARKER):
    return (name or "").replace(marker, "").strip() or None


def typed(text, number_format=COUNT_FORMAT):
    integer_part, decimal_sep, fraction = (
        (text or "").strip(" ").partition(number_format.decimal or "none")
    )
    first_group, *other_groups = integer_part.split(number_format.group)
    digits = first_group + "".join(other_groups)
    has_valid_grouping = (
        not other_groups
        or 1 <= len(first_group) <= 3
        and all(len(group) == 3 for group in other_groups)
    )
    if not (
        has_valid_grouping
        and re.fullmatch("[0-9]{1,15}", digits)
        and (not decimal_sep or re.fullmatch("[0-9]+", fraction))
    ):
        return None
    return float(f"{digits}.{fraction}") if number_format.decimal else int(digits)


def fold(name):
    unaccented = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", name or ""))
    return " ".join(re.findall("[A-Za-z0-9]+", unaccented)).upper()


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def match_greedily(pairs):
    matches = []
    for left, right, similarity in sorted(pairs, key=lambda pair: (-pair[2], pair)):
        if all(left != pair[0] and right != pair[1] for pair in matches):
            matches.append((left, right, similarity))
    return matches


def count_reported_names(tables):
    return Counter(
        filter(None, (clean(line["instituicao"]) for line in tables["complaints"]))
    )


def count_registry_names(tables):
    return Counter(
        filter(None, (clean(line["nome"], REGISTRY_MARKER) for line in tables["banks"]))
    )


def _most_common(counts):
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def normalized_name_links(tables):
    banks = [
        (fold(row["banco_ds_nome"]), row["banco_id"]) for row in tables["bank_lookup"]
    ]
    for name in count_reported_names(tables):
        normalized = fold(name)
        neg_score, bank_id = min(
            ((-passing_score(normalized, bank_name), key) for bank_name, key in banks),
            default=(0, None),
        )
        yield (
            (name, normalized, bank_id, -neg_score)
            if neg_score
            else (name, normalized, None, None)
        )


def employer_banks(tables):
    names = {
        line["line_id"]: clean(line["nome"], REGISTRY_MARKER)
        for line in tables["banks"]
    }
    banks = [
        (set(fold(name).split()), line_id, name) for line_id, name in names.items()
    ]
    for employer in {
        line["employer_name"]
        for line in tables["ratings_base"] + tables["ratings_compare"]
    } - {None}:
        brand_words = set(fold(employer).split())
        matches = sorted(
            (len(words), line_id, name)
            for words, line_id, name in banks
            if brand_words and brand_words <= words
        )
        yield employer, len(matches), *(
            (*matches[0][1:], len(brand_words) / matches[0][0])
            if matches
            else (None,) * 3
        )


def spelling_clusters(tables):
    counts = count_reported_names(tables) + count_registry_names(tables)
    for name, cluster in groups(
        counts, (pair for pair in combinations(counts, 2) if passing_score(*pair))
    ).items():
        yield name, counts[name], _most_common(
            {member: counts[member] for member in cluster}
        ), len(cluster)


def master_records(tables):
    rows = [
        (clean(line["nome"], REGISTRY_MARKER), typed(line["cnpj"]))
        for line in tables["banks"]
    ]
    rows += [
        (clean(line["instituicao"]), typed(line["cnpj_if"]))
        for line in tables["complaints"]
    ]
    rows += [
        (row["banco_ds_nome"], row["banco_nr_cnpj"]) for row in tables["bank_lookup"]
    ]
    rows = [row for row in rows if row[0] not in (None, "", "NÃO INFORMADA")]
    edges = (
        (a, b)
        for (a, cnpj_a), (b, cnpj_b) in combinations(set(rows), 2)
        if cnpj_a == cnpj_b and cnpj_a is not None
    )
    for name, members in groups({name for name, _ in rows}, edges).items():
        name_counts = Counter(other for other, _ in rows if other in members)
        cnpj_counts = Counter(
            cnpj for other, cnpj in rows if other in members and cnpj is not None
        )
        yield name, _most_common(name_counts), _most_common(cnpj_counts), len(
            name_counts
        ), len(cnpj_counts)


def one_to_one_pairs(tables):
    pairs = product(
        count_registry_names(tables),
        {row["banco_ds_nome"] for row in tables["bank_lookup"]},
    )
    return match_greedily(
        (*pair, passing_score(*pair)) for pair in pairs if passing_score(*pair)
    )


def spelling_chains(tables):
    lookup, unmatched = tables["bank_lookup"], set(count_reported_names(tables))
    hops, frontier = 1, {
        name: row["banco_ds_nome"]
        for name in unmatched
        if (row := find_best_match(name, lookup)[0])
    }
    while frontier:
        yield from ((name, hops, bank) for name, bank in frontier.items())
        unmatched -= set(frontier)
        candidates = {
            name: [
                bank for other, bank in frontier.items() if passing_score(name, other)
            ]
            for name in unmatched
        }
        hops, frontier = hops + 1, {
            name: min(banks) for name, banks in candidates.items() if banks
        }
    yield from ((name, None, None) for name in unmatched)
