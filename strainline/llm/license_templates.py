"""Notice templates for detecting well-known licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. ``license`` is the SPDX id where one exists."""

    license: str
    text: str


# Short notices, and the opening grant clauses of full license texts.
_NOTICE_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "under the Apache License 2.0"),
    LicenseTemplate("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("BSD-2-Clause", "BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "BSD 3-Clause License"),
    LicenseTemplate("CC0-1.0", "CC0 1.0"),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, v. 2.0"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License Version 2.0"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_NOTICE_FORMATS = (
    "{name}, version {version}",
    "{name} as published by the Free Software Foundation, either version {version} of the License",
)

_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_NOTICE_FORMATS = ("CC {code} {version}", "Creative Commons {terms} {version}")

LICENSE_TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        LicenseTemplate(license_id, notice_format.format(name=name, version=version))
        for license_id, name, version in _GNU_LICENSES
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}",
            notice_format.format(code=code, terms=terms, version=version),
        )
        for code, terms in _CC_TERMS.items()
        for version in ("3.0", "4.0")
        for notice_format in _CC_NOTICE_FORMATS
    ),
)
