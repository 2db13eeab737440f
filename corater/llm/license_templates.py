"""Default license names and standard notices used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A labeled license text. Matching is fuzzy outside its required `key_phrases`, or exact if it has none."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# License family names.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# (label, name, version) for each GNU license.
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# (abbreviation, full name) for each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Standard license notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License, Version 2.0",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose with or without fee is hereby granted",),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    *(
        LicenseTemplate(label, f"{name}, version {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            f"Software Foundation, either version {version} of the License",
            (name, f"version {version} of the License"),
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(f"cc-{abbrev}-4.0", f"CC {abbrev} 4.0")
        for abbrev, _ in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        LicenseTemplate(f"cc-{abbrev}-4.0", f"Creative Commons {name} 4.0")
        for abbrev, name in _CREATIVE_COMMONS_LICENSES
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = FAMILY_NAME_TEMPLATES + NOTICE_TEMPLATES
