"""Default text templates for the license scan."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """License text that identifies `label`. An `exact` template matches only a contiguous, unchanged word sequence.

    Other templates allow edits, except in the `decisive` phrase: three or more words that distinguish the template
    from similar ones.
    """

    label: str
    text: str
    exact: bool = False
    decisive: str = ""


# The names of the three most common license families.
FAMILY_NAMES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

# Creative Commons abbreviations and versions, mapped to the names used in their notices.
CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# SPDX identifier prefixes. Versioned ones are distinctive enough to match anywhere; the others must follow the tag.
SPDX_TAG = "SPDX-License-Identifier:"
SPDX_VERSIONED = "AGPL-3.0 Apache-2.0 BUSL-1.1 EPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0 SSPL-1.0".split()
SPDX_NAMES = (
    "0BSD AGPL Apache CDDL EPL EUPL GFDL GPL ISC LGPL MIT MPL Unlicense Zlib".split()
)

# Common short forms of other licenses and terms.
SHORT_FORMS = (
    Template("all-rights-reserved", "All rights reserved", exact=True),
    Template("agpl", "Affero General Public License", exact=True),
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("bsd-2-clause", "BSD 2-Clause", exact=True),
    Template("bsd-3-clause", "BSD 3-Clause", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    *(Template("cc-by", f"CC BY {version}", exact=True) for version in CC_VERSIONS),
    *(
        Template(f"cc-{terms.lower()}", f"CC {terms}", exact=True)
        for terms in CC_TERMS
        if terms != "BY"
    ),
    *(
        Template(name.partition("-")[0].lower(), name, exact=True)
        for name in SPDX_VERSIONED
    ),
    *(Template(name.lower(), f"{SPDX_TAG} {name}", exact=True) for name in SPDX_NAMES),
)


def _gnu_notice(label: str, work_type: str, license_name: str) -> Template:
    grant = f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the"
    return Template(
        label,
        f"{grant} {license_name} as published by the Free Software Foundation",
        decisive=license_name,
    )


def _creative_commons_notice(terms: str, version: str) -> Template:
    license_name = f"Commons {CC_TERMS[terms]} {version}"
    license_name = (
        license_name
        if version == "4.0"
        else license_name.replace("NoDerivatives", "NoDerivs")
    )
    notice = f"This work is licensed under a Creative {license_name} {CC_VERSIONS[version]} License"
    return Template(f"cc-{terms.lower()}", notice, decisive=license_name)


# Opening sentences of the standard notice that each license asks authors to attach to their work.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    _gnu_notice("gpl", "program", "GNU General Public License"),
    _gnu_notice("agpl", "program", "GNU Affero General Public License"),
    _gnu_notice("lgpl", "library", "GNU Lesser General Public License"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
    *(
        _creative_commons_notice(terms, version)
        for terms in CC_TERMS
        for version in CC_VERSIONS
    ),
)

TEMPLATES = FAMILY_NAMES + SHORT_FORMS + NOTICES
