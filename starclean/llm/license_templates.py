"""Names and standard notices used to detect common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence's wording and the key phrases that a text must contain to match it.

    If no key phrases are given, the whole wording is the required phrase.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Names and short identifiers that must match word for word.
_NAMES = {
    "agpl": ("Affero General Public License", "AGPL-3.0"),
    "all-rights-reserved": ("All rights reserved",),
    "apache": ("Apache License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nc-nd": (
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "cc-by-nc-sa": (
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "epl": ("Eclipse Public License", "EPL-2.0"),
    "gfdl": ("GNU Free Documentation License",),
    "gpl": ("General Public License", "GPL-2.0", "GPL-3.0"),
    "isc": ("ISC License",),
    "lgpl": ("Lesser General Public License", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "SPDX-License-Identifier: MIT"),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
}

# Opening sentences of public licence notices, fuzzy-matched to allow minor rewording.
_NOTICES = (
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        ("in compliance with the License", "Apache"),
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
        ("GNU General Public", "Free Software Foundation"),
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain""",
        ("free and unencumbered", "public domain"),
    ),
    Template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely""",
        ("is granted to anyone", "including commercial applications"),
    ),
)

TEMPLATES = (
    *(Template(label, name) for label, names in _NAMES.items() for name in names),
    *_NOTICES,
)
