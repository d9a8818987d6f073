"""Text templates used to train the licence classifier and to verify its predictions."""

UNKNOWN, NO_LICENSE = "unknown", "none"

# Sentences in which a licence is commonly named.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}; see the LICENSE file for details.",
    "The content is available under a {} unless otherwise noted.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)


def _creative_commons_names(titles: dict[str, str]) -> tuple[str, ...]:
    short_names = (
        f"CC {code} {version}" for code in titles for version in ("2.0", "3.0", "4.0")
    )
    editions = ("License", "4.0 International License")
    return *short_names, *(
        f"Creative Commons {title} {edition}"
        for title in titles.values()
        for edition in editions
    )


# The names and SPDX identifiers of each family. Those under UNKNOWN represent all licences without their own family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT", "MIT licence"),
    "Apache": ("Apache License, Version 2.0", "Apache-2.0", "Apache Software License"),
    "BSD": ("BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"),
    "ISC": ("ISC License", "ISC"),
    "MPL": ("Mozilla Public License, v. 2.0", "MPL-2.0"),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License v2",
        "GPL-3.0-or-later",
        "GNU GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License v3",
        "LGPL-3.0",
    ),
    "AGPL": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "CC-BY": _creative_commons_names({"BY": "Attribution"}),
    "CC-BY-SA": _creative_commons_names({"BY-SA": "Attribution-ShareAlike"}),
    "CC-BY-ND": _creative_commons_names({"BY-ND": "Attribution-NoDerivatives"}),
    "CC-BY-NC": _creative_commons_names(
        {
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }
    ),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "Unlicense",
    ),
    UNKNOWN: (
        "Eclipse Public License 2.0",
        "Artistic License",
        "SIL Open Font License, Version 1.1",
        "Boost Software License, Version 1.0",
        "European Union Public Licence",
        "Open Database License",
        "GNU Free Documentation License",
        "zlib License",
        "Common Development and Distribution License",
        "Open Government Licence v3.0",
        "Educational Community License, Version 2.0",
        "Server Side Public License",
    ),
}

# Sentences from each family's standard notice.
LICENSE_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    **{
        family: (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            "published by the Free Software Foundation, either version 3 of the License, or any later version.",
            f"You should have received a copy of the {name} along with this program.",
        )
        for family, name in (
            ("GPL", "GNU General Public License"),
            ("LGPL", "GNU Lesser General Public License"),
            ("AGPL", "GNU Affero General Public License"),
        )
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    # Hard negatives: ordinary sentences that share words with licences.
    NO_LICENSE: (
        "She studied at MIT and then worked on free software for the general public.",
        "The Apache web server was released in a new version 2.0 last year.",
        "He lost his driving license and has to work from home.",
        "All the seats were reserved, and the rights of passengers were not mentioned.",
        "The creative team met in the commons to discuss the project and its terms.",
        "You may obtain a copy of the file from the source, free of charge.",
        "The program is available in 4.0 and 3.0; see the documentation for details.",
        "This work was published under the following conditions of use.",
        "Wir fahren mit dem Zug, y todos los demás, et tous les autres.",
    ),
}

# Stop words. An n-gram made up only of these is excluded from the vocabulary.
FUNCTION_WORDS = """
    a all an and any are as at be by can for from has have he his if in is it its no not of on or she that the then
    this to was were with you
""".split()


def templates() -> list[tuple[str, str, str]]:
    """Return every template as a tuple of family, licence name or notice, and a sentence containing it."""
    statements = [
        (family, name, template.format(name))
        for family in LICENSE_NAMES
        for name in LICENSE_NAMES[family]
        for template in STATEMENT_TEMPLATES
    ]
    return statements + [
        (family, notice, notice)
        for family, notices in LICENSE_NOTICES.items()
        for notice in notices
    ]
