"""Templates of standard licence notices, used for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice, the key phrases a match must contain verbatim, and the confidence of a perfect match."""

    label: str
    wording: str
    key_phrases: tuple[str, ...]
    certainty: float = 1.0


# Licence names that are always reported, even where they are only mentioned.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MENTION_CONFIDENCE = 0.5

# Notices and distinctive passages, as published by the licence stewards.
NOTICES = (
    Template("mit", "under the MIT License", ("mit license",)),
    Template("mit", "under the MIT Licence", ("mit licence",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted free of charge",),
    ),
    Template(
        "apache", "Licensed under the Apache License, Version 2.0", ("apache license",)
    ),
    Template("apache", "www.apache.org/licenses/LICENSE-2.0", ("apache org licenses",)),
    Template(
        "gpl",
        "licensed under the GNU General Public License",
        ("gnu general public license",),
    ),
    Template("gpl", "under the GNU GPL", ("gnu gpl",)),
    *(
        Template(
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
            "as published by the Free Software Foundation",
            (name,),
        )
        for label, name in {
            "gpl": "GNU General Public License",
            "lgpl": "GNU Lesser General Public License",
            "agpl": "GNU Affero General Public License",
        }.items()
    ),
    Template(
        "lgpl",
        "Lesser General Public License",
        ("lesser general public license",),
        MENTION_CONFIDENCE,
    ),
    Template(
        "agpl",
        "Affero General Public License",
        ("affero general public license",),
        MENTION_CONFIDENCE,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("permission to use copy modify", "with or without fee"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license",),
    ),
    Template(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("eclipse public license",),
    ),
    Template(
        "boost",
        "Distributed under the Boost Software License, Version 1.0",
        ("boost software license",),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
        ("alter it and redistribute it freely",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Template(
        "gfdl",
        "under the terms of the GNU Free Documentation License",
        ("free documentation license",),
    ),
    Template("cc0", "CC0 1.0 Universal", ("cc0 1.0",)),
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)

# Short and full names of the Creative Commons licences, and their published versions.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = (2, 3, 4)

# Labels that are also the first word of an SPDX identifier.
SPDX_LABELS = (
    "mit",
    "apache",
    "gpl",
    "lgpl",
    "agpl",
    "bsd",
    "isc",
    "mpl",
    "epl",
    "zlib",
    "unlicense",
    "cc0",
)

TEMPLATES = (
    *NOTICES,
    *(
        Template(f"cc-{short_name}", f"{name} {version}", (f"{name} {version}",))
        for short_name, full_name in CREATIVE_COMMONS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for version in CREATIVE_COMMONS_VERSIONS
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {label}", (f"identifier {label}",))
        for label in SPDX_LABELS
    ),
)
