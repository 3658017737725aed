"""Standard notice texts for common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice that identifies a license. Templates in a ``family`` differ by only a few words."""

    license: str
    family: str
    text: str


def _gnu_templates(license_id: str, title: str, version: str) -> list[LicenseTemplate]:
    short_notice = f"licensed under the {title}, version {version}"
    full_notice = (
        f"you can redistribute it and/or modify it under the terms of the {title} as published by"
        f" the Free Software Foundation, either version {version} of the License"
    )
    return [
        LicenseTemplate(license_id, "gnu line", short_notice),
        LicenseTemplate(license_id, "gnu header", full_notice),
    ]


def _creative_commons_templates(code: str, terms: str) -> list[LicenseTemplate]:
    full_notice = f"licensed under a Creative Commons {terms} 4.0 International License"
    return [
        LicenseTemplate(f"CC-{code}-4.0", "cc line", f"Licensed under CC {code} 4.0"),
        LicenseTemplate(f"CC-{code}-4.0", "cc sentence", full_notice),
    ]


_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met"
)

# Licenses use their SPDX identifiers where available.
NOTICES = (
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
    LicenseTemplate(
        "Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("BSD", "bsd", _BSD_TEXT),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    LicenseTemplate("CC0-1.0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    *_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    LicenseTemplate(
        "ISC",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate("MIT", "mit line", "Licensed under the MIT License"),
    LicenseTemplate("MIT", "mit line", "Released under the MIT License"),
    LicenseTemplate(
        "MIT",
        "mit grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
