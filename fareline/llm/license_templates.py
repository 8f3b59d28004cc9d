"""Text templates for detecting common licenses, paired with their SPDX identifiers."""

# Standard notices and the grant clauses of short permissive licenses, as published.
_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_MIT_TERMS = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC_TERMS = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at"""
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the
    Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Identifier, name and version of each GNU license, and the terms of each Creative Commons license.
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT_TERMS),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("ISC", _ISC_TERMS),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NO_ENDORSEMENT),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (key, _GNU_NOTICE.format(name=name, version=version))
        for key, name, version in _GNU_LICENSES
    ),
    *((key, f"GNU {name}, version {version}") for key, name, version in _GNU_LICENSES),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS.items()
    ),
)
