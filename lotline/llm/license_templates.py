"""Default phrases and notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. Templates in a ``family`` are nearly identical, so only the best match labels a document."""

    label: str
    family: str
    text: str


# Exact phrases that are enough to identify a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard one-line notices for common licenses, and distinctive sentences from their published texts.
TEMPLATES = (
    LicenseTemplate(
        "agpl-3",
        "gnu",
        "licensed under the GNU Affero General Public License, version 3",
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate("cc-by", "cc", "Licensed under CC BY 4.0"),
    LicenseTemplate(
        "cc-by",
        "cc",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate("cc-by-nc", "cc", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate(
        "cc-by-nc",
        "cc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseTemplate("cc-by-nd", "cc", "Licensed under CC BY-ND 4.0"),
    LicenseTemplate(
        "cc-by-nd",
        "cc",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    LicenseTemplate("cc-by-sa", "cc", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate(
        "cc-by-sa",
        "cc",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    LicenseTemplate("cc0", "cc", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "gpl-2", "gnu", "licensed under the GNU General Public License, version 2"
    ),
    LicenseTemplate(
        "gpl-2",
        "gnu",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
    ),
    LicenseTemplate(
        "gpl-3", "gnu", "licensed under the GNU General Public License, version 3"
    ),
    LicenseTemplate(
        "gpl-3",
        "gnu",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "gnu", "under the terms of the GNU Lesser General Public License"
    ),
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
