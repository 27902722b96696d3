"""Default notice templates for license scanning."""

import re
from typing import NamedTuple

_WORD_PATTERN = re.compile(r"[a-z0-9\x80-\U0010ffff]+")


class LicenseTemplate(NamedTuple):
    """A license notice and its label. Square brackets mark key phrases that must occur verbatim."""

    label: str
    text: str

    def parse(self) -> tuple[list[str], list[range]]:
        """Return the notice's tokens and the token range of each key phrase."""
        tokens, phrase_spans = [], []
        lowercase_text = self.text.encode().lower().decode()
        for index, part in enumerate(
            re.split(r"\[(.*?)\]", lowercase_text, flags=re.DOTALL)
        ):
            start = len(tokens)
            tokens += _WORD_PATTERN.findall(part)
            if index % 2 and len(tokens) > start:
                phrase_spans.append(range(start, len(tokens)))
        if not phrase_spans:
            raise ValueError(f"the template for {self.label} has no key phrase")
        return tokens, phrase_spans


# Phrases that identify a license family regardless of context.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

# Standard notices for common licenses, labelled with their lowercase SPDX identifiers.
NOTICES = (
    LicenseTemplate(
        "agpl-3.0", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by", "under a [Creative Commons Attribution] 4.0 International License"
    ),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl-2.0", "the GNU [General Public License], [version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU [General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate("gpl-3.0", "the GNU [General Public License], [version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU [General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify, and/or distribute] this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU [Lesser General Public License]"
    ),
    LicenseTemplate("mit", "[under the MIT License]"),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
