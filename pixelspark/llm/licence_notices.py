"""Text templates for detecting common public licences. Braces mark required key phrases."""

# Names that identify a licence family wherever they appear.
FAMILY_NAMES = (
    ("mit", "{MIT License}"),
    ("apache", "{Apache License}"),
    ("gpl", "{General Public License}"),
)

# Standard notices, opening sentences and short forms, labelled by lower-case SPDX identifier where there is one.
NOTICES = (
    (
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    ("apache-2.0", "the {Apache License, Version 2.0}"),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    (
        "apache-2.0",
        "You may obtain a copy of the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    ("gpl-2.0", "the {GNU General Public License}, {version 2}"),
    ("gpl-3.0", "the {GNU General Public License}, {version 3}"),
    *(
        (
            label,
            f"you can redistribute it and/or modify it under the terms of the {{GNU {name} Public License}} as "
            f"published by the Free Software Foundation, either {{version {version}}} of the License",
        )
        for label, name, version in (
            ("gpl-2.0", "General", "2"),
            ("gpl-3.0", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3.0", "Lesser General", "3"),
            ("agpl-3.0", "Affero General", "3"),
        )
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    (
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "isc",
        "{Permission to use}, copy, modify, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    (
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    ("cc0-1.0", "{CC0 1.0}"),
    *(
        (f"cc-{abbreviation.lower()}-4.0", wording)
        for abbreviation, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for wording in (
            f"{{CC {abbreviation} 4.0}}",
            f"{{Creative Commons}} {{{name} 4.0}}",
        )
    ),
    ("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = FAMILY_NAMES + NOTICES
