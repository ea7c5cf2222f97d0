"""Synthetic credentials and hard negatives for training the secret tagger. None of the credentials are real."""

from __future__ import annotations

import string
from collections.abc import Sequence
from random import Random

# Publicly documented prefixes of widely used access tokens.
TOKEN_PREFIXES = [
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
]
SECRET_NAMES = [
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "access_key",
    "private_key",
    "client_secret",
    "auth",
    "credentials",
]
NON_SECRET_NAMES = [
    "name",
    "host",
    "port",
    "user",
    "path",
    "version",
    "timeout",
    "id",
    "url",
    "mode",
    "date",
    "class",
]

_ALPHANUMERIC = string.ascii_letters + string.digits
_ASSIGNMENT_TEMPLATES = [
    ("{}=", ""),
    ("{} = ", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
]

# (prefix, secret, suffix). The secret is empty for negative examples.
Phrase = tuple[str, str, str]


class SyntheticExampleGenerator:
    """Seeded generator of training phrases. ``words`` are ordinary corpus words used to build names and passwords."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self.random = Random(seed)
        self._words = words or NON_SECRET_NAMES

    def phrase(self) -> Phrase:
        generators = [
            self._bare_key,
            self._named_key,
            self._password,
            self._look_alike,
            self._setting,
            self._talk,
        ]
        return self.random.choices(generators, weights=[3, 2, 2, 5, 3, 1])[0]()

    def _bare_key(self) -> Phrase:
        prefix, suffix = self.random.choice(
            [("", ""), ("", ""), ("", "."), ("", ","), ('"', '"'), ("Bearer ", "")]
        )
        return prefix, self._key(), suffix

    def _named_key(self) -> Phrase:
        prefix, suffix = self._assignment(SECRET_NAMES)
        return prefix, self._key(), suffix

    def _password(self) -> Phrase:
        password = self.random.choice(
            [
                self._word().title() + self._digits(1, 4),
                self._word() + self._digits(2, 4),
                self._drawn(_ALPHANUMERIC, 8, 16),
            ]
        )
        url_parts = (
            f"{self.random.choice(['postgres', 'https', 'amqp'])}://{self._word()}:",
            f"@{self._host()}",
        )
        prefix, suffix = (
            url_parts if self.random.random() < 0.25 else self._assignment(SECRET_NAMES)
        )
        return prefix, password, suffix

    def _look_alike(self) -> Phrase:
        return self._harmless_value(), "", ""

    def _setting(self) -> Phrase:
        prefix, suffix = self._assignment(
            [*NON_SECRET_NAMES, self._word(), self._word()]
        )
        return (
            prefix + self.random.choice([self._word(), self._harmless_value()]),
            "",
            suffix,
        )

    def _talk(self) -> Phrase:
        return (
            self.random.choice(SECRET_NAMES) + self.random.choice(["", "", ",", "."]),
            "",
            "",
        )

    def _assignment(self, names: Sequence[str]) -> tuple[str, str]:
        (prefix, suffix), name = self.random.choice(
            _ASSIGNMENT_TEMPLATES
        ), self.random.choice(names)
        return (
            prefix.format(
                self.random.choice([name, name.upper(), f"{self._word()}_{name}"])
            ),
            suffix,
        )

    def _key(self) -> str:
        return self.random.choice(
            [
                self.random.choice(TOKEN_PREFIXES) + self._drawn(_ALPHANUMERIC, 20, 48),
                self.random.choice(TOKEN_PREFIXES)
                + f"{self._digits(10, 13)}-{self._drawn(_ALPHANUMERIC, 20, 32)}",
                self._drawn(_ALPHANUMERIC, 20, 64),
                self._drawn(string.ascii_uppercase + string.digits, 20, 40),
                self._drawn(_ALPHANUMERIC + "+/", 32, 76)
                + self.random.choice(["", "=", "=="]),
                "eyJ"
                + ".".join(self._drawn(_ALPHANUMERIC + "-_", 20, 50) for _ in range(3)),
            ]
        )

    def _harmless_value(self) -> str:
        digits, word = self._digits, self._word
        return self.random.choice(
            [
                digits(1, 19),
                ".".join(digits(1, 3) for _ in range(self.random.randint(2, 4))),
                f"20{digits(2, 2)}-{digits(2, 2)}-{digits(2, 2)}T{digits(2, 2)}:{digits(2, 2)}:{digits(2, 2)}Z",
                f"+{digits(1, 2)} ({digits(3, 3)}) {digits(3, 3)}-{digits(4, 4)}",
                "-".join(
                    self._drawn("0123456789abcdef", length, length)
                    for length in (8, 4, 4, 4, 12)
                ),
                f"{word()}.{self.random.choice([word(), digits(1, 4)])}@{self._host()}",
                f"https://{self._host()}/{word()}/{digits(1, 6)}?{word()}={word()}",
                word()
                + "".join(word().title() for _ in range(self.random.randint(1, 4))),
                f"{word()}_{word()}_{word()}".upper(),
                word() + digits(1, 3),
            ]
        )

    def _host(self) -> str:
        return f"{self._word()}{self._digits(0, 1)}.example.{self.random.choice(['com', 'org', 'net'])}"

    def _word(self) -> str:
        return self.random.choice(self._words)

    def _digits(self, min_length: int, max_length: int) -> str:
        return self._drawn(string.digits, min_length, max_length)

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )
