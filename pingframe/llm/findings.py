"""Labelled findings to train the secret scan on where no reviewed ones exist.

Each is written out as it stands in a text, from random values whose nature is
known: credentials in settings, code and headers on one side, and on the other
the numbers, digests, identifiers, placeholders and code that are mistaken for
them. Readable values are made of the corpus's own words.
"""

from __future__ import annotations

import random
import string

# Names of settings that hold credentials, and of ones that hold digests,
# numbers or identifiers.
CREDENTIAL_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "private_key", "auth_token",
                    "client_secret", "db_password", "credential", "my-api2-secret_key")
OTHER_NAMES = ("checksum", "sha256", "md5", "commit", "uuid", "digest", "order", "invoice", "version", "card", "phone", "id", "hash",
               "build", "image", "author", "color")
PATHS = (None, "src", "config/app.yml", "docs/example.md", "tests/fixture.py")
ASSIGNMENTS = (" = ", "=", ": ", ":", " := ", "\": ")


def _drawn(draw: random.Random, alphabet: str, low: int, high: int) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(low, high)))


def _credential(draw: random.Random) -> str:
    """A random value as generated by machines or chosen by people."""
    printable = string.ascii_letters + string.digits
    kind = draw.randrange(7)
    if kind == 0:
        return _drawn(draw, "0123456789abcdef", 24, 64)
    if kind == 1:
        return _drawn(draw, "0123456789ABCDEF", 24, 64)
    if kind == 2:
        return _drawn(draw, printable + "+/", 20, 90)
    if kind == 3:
        return _drawn(draw, printable + "&!$%-_ ", 5, 16)
    if kind == 4:
        return _drawn(draw, string.ascii_letters, 8, 40)
    if kind == 5:
        return ".".join(_drawn(draw, printable, 2, 60) for _ in range(draw.randint(2, 3)))
    return _drawn(draw, printable, 1, 5) if draw.random() < 0.5 else _drawn(draw, draw.choice(("k", "xyz", "xyz01")), 30, 12_000)


def _number(draw: random.Random) -> str:
    kind = draw.randrange(4)
    if kind == 0:
        return _drawn(draw, string.digits, 16, 20)
    if kind == 1:
        return _drawn(draw, "0123456789abcdef", 32, 64)
    if kind == 2:
        return "-".join(_drawn(draw, "0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12))
    return f"{_drawn(draw, string.digits, 4, 4)}-{_drawn(draw, string.digits, 2, 2)}-{_drawn(draw, string.digits, 8, 12)}"


def labelled_findings(words: list[str], count: int, seed: int) -> list[tuple[str | None, str, str, str, int]]:
    """count findings: path, before, value, after, is_secret. words: common
    words of the corpus."""
    draw, found = random.Random(seed), []

    def prose() -> str:
        return " ".join(draw.choices(words, k=draw.randint(2, 6)))

    def shown(name: str) -> str:
        return draw.choice((name, name.upper(), name.title()))

    for _ in range(count):
        quote, before, after = draw.choice("\"'`"), prose() + " ", " " + prose()
        credential, other = shown(draw.choice(CREDENTIAL_NAMES)), shown(draw.choice(OTHER_NAMES))
        sign, kind, is_secret = draw.choice(ASSIGNMENTS), draw.randrange(10), 0
        if kind < 3:
            before, value, after, is_secret = before + credential + sign + quote, _credential(draw), quote + after, 1
        elif kind == 3:
            before, value, is_secret = before + credential + sign, _credential(draw).replace(" ", "#") + "7k", 1
        elif kind == 4:
            # A setting, where a word is a password like any other.
            before, value, is_secret = f"\n{credential.upper().replace('-', '_').replace('2', '')}=", draw.choice(words), 1
        elif kind == 5:
            value = _number(draw)
        elif kind == 6:
            closing = quote if draw.random() < 0.5 else ""
            before, value, after = before + other + sign + closing, _number(draw), closing + after
        elif kind == 7:
            # A placeholder in place of the credential.
            value = draw.choice("-_ ").join(draw.choices(words, k=draw.randint(3, 6)))
            before, after = before + credential + sign + quote, quote + after
        elif kind == 8:
            before += credential + draw.choice((" = ", ": ", "="))
            value = draw.choice((draw.choice(words), "None", _drawn(draw, string.digits, 1, 4), f"{draw.choice(words)}.{draw.choice(words)}",
                                 "${" + draw.choice(words)))
            if before.endswith("=") and not before.endswith(" = "):
                before += " "
        else:
            before += credential + " = "
            value = f"{draw.choice(words)}_{draw.choice(words)}({draw.choice(words)})"
        found.append((draw.choice(PATHS), before, value, after, is_secret))
    return found
