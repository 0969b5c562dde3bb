"""Default licence catalog and scoring policy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps notice phrases to licence labels. Matching ignores case and punctuation.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    **BASE_NOTICES,
    "gnu general public licence": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}

# Permissiveness ranges from 1 (at most attribution required) to 0 (no reuse allowed). Not legal advice.
PERMISSIVENESS_SCORES = {
    **dict.fromkeys(
        ("mit", "apache", "bsd", "0bsd", "isc", "zlib", "cc0", "unlicense", "cc-by"),
        1.0,
    ),
    **dict.fromkeys(("lgpl", "mpl", "epl", "cc-by-sa"), 0.7),
    **dict.fromkeys(("gpl", "gfdl"), 0.4),
    "agpl": 0.3,
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), 0.1),
    "proprietary": 0.0,
}

# Exceptions that relax a licence, mapped to the minimum score of a licence that carries them.
EXCEPTION_SCORES = {
    "classpath-exception": 0.7,
    "gcc-exception": 0.7,
    "linux-syscall-note": 0.5,
    "llvm-exception": 1.0,
}

OTHER_LABEL = "other"


@dataclass(frozen=True)
class LicensePolicy:
    """Notice phrases to detect and the permissiveness scores to assign.

    `unlicensed` is the score for a text with no matches, and `unknown` the score for an unrecognised licence.
    Notices with a label in `unless_licensed` count only when nothing else is found, because many licences
    reserve all rights before granting some.
    """

    notices: Mapping[str, str] = field(default_factory=NOTICES.copy)
    freedom: Mapping[str, float] = field(default_factory=PERMISSIVENESS_SCORES.copy)
    exceptions: Mapping[str, float] = field(default_factory=EXCEPTION_SCORES.copy)
    unless_licensed: frozenset[str] = frozenset({"proprietary"})
    unlicensed: float = 0.5
    unknown: float = 0.2

    def label_of(self, identifier: str) -> str:
        """Return an identifier's licence family, e.g. `gpl` for `GPL-2.0-or-later` or `cc-by-nc` for `CC-BY-NC-4.0`."""
        return _match_license_family(identifier, self.freedom) or OTHER_LABEL

    def rate(self, label: str, exception: str = "") -> float:
        """Return a licence's permissiveness score, applying `exception` if given."""
        exception_score = self.exceptions.get(
            _match_license_family(exception, self.exceptions), 0.0
        )
        return max(self.freedom.get(label, self.unknown), exception_score)


def _match_license_family(identifier: str, families: Mapping[str, float]) -> str | None:
    name = identifier.lower().rstrip("+") + "-"
    return max(
        (family for family in families if name.startswith(f"{family}-")),
        key=len,
        default=None,
    )
