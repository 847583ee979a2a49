"""Text templates for license detection. Matching ignores case and punctuation."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the license `label`.

    A matching span must contain at least `min_coverage` of the template's words and every `required` phrase. These
    phrases, of three or more words each, distinguish similar licenses. A coverage of 1 requires an exact,
    contiguous match.
    """

    label: str
    text: str
    min_coverage: float = 1.0
    required: tuple[str, ...] = ()


def _notice_template(label: str, text: str, *required: str) -> LicenseTemplate:
    return LicenseTemplate(label, text, 0.7, required)


def _gnu_notice_template(
    label: str, software_type: str, name: str, version: str
) -> LicenseTemplate:
    text = (
        f"This {software_type} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version."
    )
    return _notice_template(label, text, name, f"version {version} of")


# The three most common license references.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Additional license names and SPDX identifiers.
PHRASES = (
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    LicenseTemplate("lgpl-3", "GNU Lesser General Public License, version 3"),
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
)

# Grant clauses and standard file headers of common licenses, in their published wording.
NOTICES = (
    _notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    _notice_template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "the Apache License",
    ),
    _notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    _notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    _notice_template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        "Mozilla Public License",
    ),
    _notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    _gnu_notice_template("gpl-2", "program", "GNU General Public License", "2"),
    _gnu_notice_template("gpl-3", "program", "GNU General Public License", "3"),
    _gnu_notice_template(
        "lgpl-2.1", "library", "GNU Lesser General Public License", "2.1"
    ),
    _gnu_notice_template("lgpl-3", "library", "GNU Lesser General Public License", "3"),
    _gnu_notice_template("agpl-3", "program", "GNU Affero General Public License", "3"),
)

TEMPLATES = BASE_PHRASES + PHRASES + NOTICES
