"""Names and standard notices of common licences, as published by the licence stewards."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies a licence. Key phrases in brackets are required to match."""

    name: str
    label: str
    text: str


# Licence names, which match wherever their words appear consecutively.
NAME_TEMPLATES = (
    Template("mit-name", "mit", "[MIT License]"),
    Template("apache-name", "apache", "[Apache License]"),
    Template("gpl-name", "gpl", "[General Public License]"),
)

# Licence notices, which allow minor wording differences outside their key phrases.
NOTICE_TEMPLATES = (
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to [deal in the Software]"
        " without restriction",
    ),
    Template(
        "apache-2.0-notice",
        "apache-2.0",
        "Licensed under the [Apache License, Version 2.0]",
    ),
    Template("gpl-2.0-title", "gpl-2.0", "GNU [General Public License, version 2]"),
    Template("gpl-3.0-title", "gpl-3.0", "GNU [General Public License, version 3]"),
    Template(
        "gpl-2.0-notice",
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software"
        " Foundation; either [version 2] of the License",
    ),
    Template(
        "gpl-3.0-notice",
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software"
        " Foundation, either [version 3] of the License",
    ),
    Template("lgpl-title", "lgpl", "GNU [Lesser General Public License]"),
    Template("agpl-title", "agpl", "GNU [Affero General Public License]"),
    Template("gfdl-title", "gfdl", "GNU [Free Documentation License]"),
    Template(
        "mpl-notice",
        "mpl",
        "subject to the terms of the [Mozilla Public License]",
    ),
    Template("epl-notice", "epl", "under the terms of the [Eclipse Public License]"),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are"
        " permitted] provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with"
        " or without fee] is hereby granted",
    ),
    Template(
        "zlib-terms",
        "zlib",
        "The [origin of this software must not be misrepresented]; you must not claim that you"
        " wrote the original software",
    ),
    Template("boost-notice", "bsl", "Distributed under the [Boost Software License]"),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0-mark", "cc0", "[CC0 1.0] Universal"),
    Template("cc-by-mark", "cc-by", "Licensed under [CC BY 4.0]"),
    Template("cc-by-sa-mark", "cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template("cc-by-nc-mark", "cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template("cc-by-nd-mark", "cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    Template(
        "cc-by-title", "cc-by", "[Creative Commons Attribution 4.0] International"
    ),
    Template(
        "cc-by-sa-title", "cc-by-sa", "[Creative Commons] [Attribution-ShareAlike]"
    ),
    Template(
        "cc-by-nc-title", "cc-by-nc", "[Creative Commons] [Attribution-NonCommercial]"
    ),
    Template("rights-reserved", "all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
