"""Default license names and notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One sentence of a license notice. Templates in the same ``family`` are mutually exclusive."""

    label: str
    family: str
    text: str


# Maps each license name, matched as an exact phrase, to its label.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)

# Common license notice sentences, mostly taken from the license texts themselves.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "apache-2.0",
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ),
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "gpl-2.0", "gnu", "licensed under the GNU General Public License, version 2"
    ),
    LicenseTemplate(
        "gpl-3.0", "gnu", "licensed under the GNU General Public License, version 3"
    ),
    LicenseTemplate("gpl-2.0", "gnu", _GNU_GRANT.format("General", "2")),
    LicenseTemplate("gpl-3.0", "gnu", _GNU_GRANT.format("General", "3")),
    LicenseTemplate("lgpl-2.1", "gnu", _GNU_GRANT.format("Lesser General", "2.1")),
    LicenseTemplate("lgpl-3.0", "gnu", _GNU_GRANT.format("Lesser General", "3")),
    LicenseTemplate("agpl-3.0", "gnu", _GNU_GRANT.format("Affero General", "3")),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "cc-by", "cc", "Creative Commons Attribution 4.0 International License"
    ),
    LicenseTemplate(
        "cc-by-sa",
        "cc",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "cc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseTemplate("cc-by-sa", "cc", "Licensed under CC BY-SA"),
    LicenseTemplate("cc-by-nc", "cc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nd", "cc", "Licensed under CC BY-ND"),
    LicenseTemplate("cc-by-nc-sa", "cc", "Licensed under CC BY-NC-SA"),
    LicenseTemplate("cc-by-nc-nd", "cc", "Licensed under CC BY-NC-ND"),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
