"""Text templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and the label assigned to its matches.

    ``decisive`` is a phrase of at least three words from ``text`` that must match exactly, because it
    is all that distinguishes this license from a related one with nearly identical text.
    """

    name: str
    label: str
    text: str
    decisive: str = ""


# Short phrases that identify a license family. These require an exact word-for-word match.
PHRASES = (
    Template("cc-by-phrase", "cc-by", "CC BY"),
    Template("gpl-phrase", "gpl", "General Public License"),
    Template("reserved-phrase", "reserved", "All rights reserved"),
)

# GNU license names, keyed by label.
_GNU = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_VERSIONS = (
    ("gpl", "2"),
    ("gpl", "3"),
    ("lgpl", "2.1"),
    ("lgpl", "3"),
    ("agpl", "3"),
)

# Creative Commons license names, keyed by label.
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The usual one-line statements of common public licenses, and the opening words of their standard notices.
NOTICES = (
    Template("mit-line", "mit", "under the MIT License"),
    Template(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "apache-line",
        "apache-2.0",
        "Apache License, Version 2.0",
        "Apache License, Version 2",
    ),
    Template(
        "apache-notice",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "the Apache License",
    ),
    Template(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mpl-notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0-line", "cc0-1.0", "CC0 1.0 Universal"),
    *(
        Template(f"{family}-{version}-line", f"{family}-{float(version)}", line, line)
        for family, version in _GNU_VERSIONS
        for line in [f"{_GNU[family]}, version {version}"]
    ),
    *(
        Template(
            f"{family}-{version}-notice",
            f"{family}-{float(version)}",
            f"is free software: you can redistribute it and/or modify it under the terms of the {terms} of the "
            "License, or (at your option) any later version.",
            terms,
        )
        for family, version in _GNU_VERSIONS
        for terms in [
            f"{_GNU[family]} as published by the Free Software Foundation, either version {version}"
        ]
    ),
    *(
        Template(f"{family}-line", f"{family}-4.0", f"{family} 4.0", f"{family} 4.0")
        for family in _CREATIVE_COMMONS
    ),
    *(
        Template(
            f"{family}-notice",
            f"{family}-4.0",
            f"licensed under a Creative Commons {name} 4.0 International License",
            f"Commons {name} 4.0",
        )
        for family, name in _CREATIVE_COMMONS.items()
    ),
)

TEMPLATES = PHRASES + NOTICES
