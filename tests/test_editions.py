import random

from shelfwise.operators import editions

SCHEMA = "isbn string, title string, author string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_titles_equal_comparing_all(spark):
    draw, titles = random.Random(2), set()
    while len(titles) < 150:  # edited copies of a few made-up titles
        title = list(("abcab" * 9)[:draw.choice([5, 9, 10, 19, 20, 21, 43])])
        for _ in range(draw.randint(0, 5)):
            at = draw.randrange(len(title))
            title[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "x"])
        titles.add("".join(title) or "a")
    names = {title: f"{k:03}" for k, title in enumerate(sorted(titles))}
    rows = [("doe", "j", "", title, isbn) for title, isbn in names.items()] + [("roe", "j", "", title, "r" + isbn) for title, isbn in names.items()]
    found = [tuple(sorted(r)) for r in editions.similar_titles(
        spark.createDataFrame(rows, "last_name string, initial string, digits string, title string, isbn string")).collect()]
    expected = {(names[a], names[b]) for a in titles for b in titles if a < b and distance(a, b) <= max(len(a), len(b)) // 10}
    assert len(found) == len(set(found)) == 2 * len(expected) and len(expected) > 100
    assert {pair for pair in found if pair[0][0] != "r"} == expected


def test_planted_editions_are_found(spark):
    rows = [("1", "The Long Road &amp; Home", "Jane DOE"), ("2", "The Long Road, Home (Paperback)", "J. Doe"), ("3", "the lomg road home", "Doe"),
            ("4", "The Long Road Home 2", "J. Doe"), ("5", "The Long Roads Home", "John Doe"), ("6", None, "J. Doe"), ("7", "The Long Road Home", None),
            ("8", "Ice", "A B"), ("9", "Ace", "A B"), ("9", "Ice (1999)", "A B"), ("0", "(none)", "A B"), ("8", "Ice", "A B")]
    found = sorted(map(tuple, editions.linked_editions(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [("1", "1", 3), ("2", "1", 3), ("5", "1", 3), ("8", "8", 2), ("9", "8", 2)]
    assert editions.linked_editions(spark.createDataFrame([], SCHEMA)).count() == 0
