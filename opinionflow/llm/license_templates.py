"""Notice templates for common licenses. License names are SPDX identifiers where available."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. A matching passage must contain every `required` phrase and no `excluded` phrase.

    The phrases distinguish licenses whose notices differ by only a word or two.
    """

    license: str
    text: str
    required: tuple[str, ...] = ()
    excluded: tuple[str, ...] = ()


def _gnu_templates(license: str, title: str, version: str) -> list[Template]:
    header = (
        f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software "
        f"Foundation, either version {version} of the License, or (at your option) any later version."
    )
    name_templates = [
        Template(license, name, (name,))
        for name in (f"{title}, version {version}", f"{title} v{version}")
    ]
    return [Template(license, header, (title, f"version {version}")), *name_templates]


def _creative_commons_templates(code: str, title: str) -> list[Template]:
    notices = (
        f"CC {code} 4.0",
        f"Creative Commons {title} 4.0",
        f"creativecommons.org/licenses/{code}/4.0",
    )
    return [Template(f"CC-{code}-4.0", notice) for notice in notices]


BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
NO_ENDORSEMENT = "to endorse or promote products"

NOTICES = [
    Template("All-Rights-Reserved", "All rights reserved."),
    Template("Apache-2.0", "Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache License 2.0"),
    Template("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    Template("BSD-2-Clause", "BSD 2-Clause License"),
    Template("BSD-2-Clause", BSD_CLAUSES, excluded=(NO_ENDORSEMENT,)),
    Template("BSD-3-Clause", "BSD 3-Clause License"),
    Template("BSD-3-Clause", BSD_CLAUSES, required=(NO_ENDORSEMENT,)),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("MIT", "under the MIT License"),
    Template("MIT", "the terms of the MIT License"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    Template("MPL-2.0", "Mozilla Public License, v. 2.0"),
    Template("MPL-2.0", "Mozilla Public License Version 2.0"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
SPDX_TAGS = [
    Template(name, f"SPDX-License-Identifier: {name}", (f"Identifier: {name}",))
    for name in dict.fromkeys(
        notice.license for notice in NOTICES if notice.license != "All-Rights-Reserved"
    )
]
TEMPLATES = (*NOTICES, *SPDX_TAGS)
