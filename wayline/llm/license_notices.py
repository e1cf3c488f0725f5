"""The usual wording of licence notices, by licence: sentences, standard headers and full texts.

The full texts stand in ``license_texts``, one file a licence.  Of the Eclipse and
the Creative Commons licences the opening words stand for the whole.
"""

from __future__ import annotations

from importlib import resources

_GNU_HEADER = (
    "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
    "License as published by the Free Software Foundation; either version {2} of the License, or (at your option) "
    "any later version."
)
_GNU = {
    "GPL": ("", ["1", "2", "3"]),
    "LGPL": ("Lesser ", ["2.1", "3"]),
    "AGPL": ("Affero ", ["3"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_SENTENCES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "under the 2-Clause BSD License"],
    "BSD-3-Clause": ["under the BSD 3-Clause License", "under the 3-Clause BSD License"],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "under the CC0 1.0 Universal",
        "under the Creative Commons Zero v1.0 Universal",
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
    "EPL-1.0": [
        "under the Eclipse Public License 1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License v1.0 which accompanies this distribution, and is available at",
        "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
        "LICENSE",
    ],
    "EPL-2.0": [
        "under the Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at",
        "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
        "LICENSE",
    ],
    "LGPL-2.0": [
        "under the GNU Library General Public License, version 2",
        _GNU_HEADER.format("This library", "Library ", "2"),
    ],
    "MPL-1.1": [
        "under the Mozilla Public License, version 1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ],
    "MPL-2.0": [
        "under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def usual_notices() -> dict[str, list[str]]:
    """All known notices by licence."""
    notices = {name: list(texts) for name, texts in _SENTENCES.items()}

    def add(name: str, *texts: str) -> None:
        notices.setdefault(name, []).extend(texts)

    for verb in ("Licensed", "Released", "Distributed", "Available", "Provided"):
        add("MIT", f"{verb} under the MIT License.")
        add("ISC", f"{verb} under the ISC License.")
        add("Unlicense", f"{verb} under the Unlicense license.")
    for short, (kind, versions) in _GNU.items():
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            title = f"GNU {kind}General Public License"
            add(name, f"This work is licensed under the {title}, version {version}.")
            add(name, f"under the {title}, version {version}", f"under the {title} v{version}")
            add(name, f"under version {version} of the {title}", _GNU_HEADER.format("This program", kind, version))
            if "." not in version:
                add(name, f"under the {title} v{version}.0", f"under the {title}, version {version}.0")
    for short, title in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{short}-{version}"
            add(name, f"Licensed under CC {short} {version}.", f"under the CC {short} {version}")
            add(name, f"under a Creative Commons {title} {version}", f"under the Creative Commons {title} {version}")
            add(name, f"creativecommons.org/licenses/{short.lower()}/{version}")
        add(
            f"CC-{short}-4.0",
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
            f"conditions of this Creative Commons {title} 4.0 International Public License",
        )
    for file in resources.files("wayline.llm").joinpath("license_texts").iterdir():
        add(file.name.removesuffix(".txt"), file.read_text("utf-8"))
    return notices
