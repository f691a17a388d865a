"""Standard licence notices and everyday wordings that the scan was not trained on."""

from __future__ import annotations

from profitlens.llm.license_scan import scan_licenses, train_license_model

NOTICES = [
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("GPL", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache", "This project is available under the Apache 2.0 license."),
    ("MIT", "The code is distributed under the terms of the MIT License, see the file beside it."),
    ("ISC", "Everything here may be used under the ISC License"),
    ("AGPL", "The server is published under the GNU AGPL v3 only"),
    ("BSD", "You can use it under the BSD 3-Clause License."),
    ("CC-BY-SA", "Photos are shared under CC BY-SA 4.0"),
    ("proprietary", "Copyright 2020 Some Body. All rights reserved."),
]
OTHERS = ["The window is open to the public under the general rule of the house.", "He was free to modify the terms of the letter.", "A copy of the river map"]


def test_standard_headers_and_short_wordings_get_their_family(spark):
    rows = [(i, f"river stone\n{text}\nwinter garden") for i, (_, text) in enumerate(NOTICES)] + [(100 + i, text) for i, text in enumerate(OTHERS)]
    rows.append((200, "Copyright 2020 Some Body. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {}
    for row in scan_licenses(documents, train_license_model(documents)).where("family <> 'unknown'").collect():
        found.setdefault(row["doc_id"], []).append(row["family"])
    assert found == {**{i: [family] for i, (family, _) in enumerate(NOTICES)}, 200: ["BSD"]}


def test_the_model_learns_from_every_paragraph(spark):
    # Made-up paragraphs with telling words; three copies of the corpus hold the same shares of each, so they teach the same.
    once = spark.range(9000).selectExpr("id AS doc_id", "concat('The ', element_at(array('license of', 'software in', 'free copy for', 'terms under'), int(pmod(hash(id), 4)) + 1), ' the ', id, ' and software is as is') AS text")
    thrice = once.selectExpr("explode(sequence(0, 2)) AS copy", "*").selectExpr("doc_id + 100000 * copy AS doc_id", "text")
    models = [train_license_model(documents) for documents in (once, thrice)]
    weights = [model.classifier.coefficientMatrix.toArray() for model in models]
    assert abs(weights[0] - weights[1]).max() < 1e-4
    assert abs(models[0].least_chance - models[1].least_chance) < 1e-4
