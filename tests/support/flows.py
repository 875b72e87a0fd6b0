"""Flow builders and an in-memory Python reference implementation of the worker."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
from rowmill.sources.tables import SEPARATORS
from tests.support import brute_force
from tests.support.tables import read_rows


def source(path, separator=",", **options):
    return "data-instream", {
        "path": path,
        "type": "file",
        "charset": "utf-8",
        "separator": separator,
        **options,
    }


def sink(path, **options):
    return "data-outstream", {"path": path, **options}


def code(node_type, text):
    return node_type, {"lambda": text}


def build_graph(**steps):
    """Build a flow graph from named steps of the form ``((type, parameters), *input_names)``."""
    edges = [
        [f"{upstream}out1", f"{name}in{i}"]
        for name, step in steps.items()
        for i, upstream in enumerate(step[1:], 1)
    ]
    return {
        "all_nodes": {name: step[0][0] for name, step in steps.items()},
        "nodes_details": {name: step[0][1] for name, step in steps.items()},
        "all_lines": {f"l{i}": edge for i, edge in enumerate(edges)},
    }


def parse_sections(text):
    """Return a flow's three sections, or None if malformed. Duplicate keys keep their last value and position."""
    try:
        flow = json.loads(
            text, parse_constant=int, object_pairs_hook=_deduplicate_keep_last
        )
    except ValueError:
        return None
    sections = [
        flow.get(key) if isinstance(flow, dict) else None
        for key in ("all_nodes", "nodes_details", "all_lines")
    ]
    return sections if all(isinstance(section, dict) for section in sections) else None


def texts(row):
    return [str(value) for value in (row if isinstance(row, (list, tuple)) else [row])]


def parse_steps(text):
    """Yield ``(name, type, parameters, input_names)`` in topological order, without using the library's parser."""
    nodes, details, edges = parse_sections(text)
    upstream = {name: {} for name in nodes}
    for src, dst in edges.values():
        assert src.endswith("out1") and not nodes[src[:-4]].endswith("outstream")
        assert dst[-3:] not in upstream[dst[:-3]]
        upstream[dst[:-3]][dst[-3:]] = src[:-4]
    visited = []
    while len(visited) < len(nodes):
        name = min(
            name
            for name in nodes
            if name not in visited and set(upstream[name].values()) <= set(visited)
        )
        ports = (
            []
            if nodes[name].endswith("instream")
            else ["in1", "in2"] if nodes[name] == "predict" else ["in1"]
        )
        assert sorted(upstream[name]) == ports and ".." not in details[name].get(
            "path", ""
        ).split("/")
        visited.append(name)
        yield name, nodes[name], details[name], [upstream[name][port] for port in ports]


class ReferenceWorker:
    """In-memory worker. Only naive Bayes models predict; others return None. Sampling keeps all rows without a ``seed``."""

    def __init__(self, data_dir, seed=None):
        self.draw = (lambda: 0) if seed is None else random.Random(seed).random
        self.lines = defaultdict(list)
        self.files = defaultdict(list)
        for table in SEPARATORS:
            for row in sorted(
                read_rows(data_dir, table), key=lambda row: row["line_id"]
            ):
                self.lines[row["owner_id"], row["path"]].append(row["line"])
        for row in sorted(
            read_rows(data_dir, "stored_files"), key=lambda row: row["file_id"]
        ):
            self.files[row["owner_id"], row["folder"]].append(row["content"])
        self.lines.default_factory = self.files.default_factory = None
        self.models = {
            (row["owner_id"], row["path"]): _make_scorer(row)
            for row in read_rows(data_dir, "saved_models")
        }
        self.tasks = {row["task_id"]: row for row in read_rows(data_dir, "tasks")}
        self.written = {}
        self.runs = []
        self.previews = {}
        self.writers = {}
        for entry_id, task_id in sorted(
            tuple(row.values()) for row in read_rows(data_dir, "task_queue")
        ):
            self.runs.append(
                (entry_id, task_id, *self._run(entry_id, self.tasks.get(task_id)))
            )

    def task_states(self):
        states = {
            task_id: (task["status"], 0, task["endtime"] is not None)
            for task_id, task in self.tasks.items()
        }
        for _, task_id, outcome, _ in self.runs:
            if outcome != "missing":
                is_finished = outcome != "deleted"
                states[task_id] = (
                    outcome if is_finished else "running",
                    states[task_id][1] + is_finished,
                    is_finished,
                )
        return [(task_id, *state) for task_id, state in states.items()]

    def _run(self, entry_id, task):
        if task is None or task["is_deleted"]:
            return "missing" if task is None else "deleted", None
        results, staged_data, staged_models = {}, {}, {}
        try:
            for name, node_type, params, input_names in list(parse_steps(task["flow"])):
                inputs, path = [results[input_name] for input_name in input_names], (
                    task["owner_id"],
                    params.get("path"),
                )
                if node_type == "data-outstream":
                    assert path[1] and not any(
                        path in existing
                        for existing in (self.lines, self.files, staged_data)
                    )
                    staged_data[path] = list(map(texts, inputs[0]))
                elif node_type == "model-outstream":
                    assert path[1] and path not in self.models | staged_models
                    staged_models[path] = inputs[0]
                else:
                    results[name] = self._apply(node_type, params, path, *inputs)
        except Exception:
            return "Fail", None
        self.lines |= {
            path: [",".join(row) for row in rows] for path, rows in staged_data.items()
        }
        self.writers |= dict.fromkeys([*staged_data, *staged_models], task["task_id"])
        self.written |= staged_data
        self.models |= staged_models
        self.previews |= {
            (entry_id, name): rows
            for name, rows in results.items()
            if isinstance(rows, list) and rows
        }
        return "Success", sum(map(len, staged_data.values()))

    def _apply(self, node_type, given, path, rows=None, second_input=None):
        match node_type:
            case "data-instream" if given["type"] == "file":
                charset = given["charset"] if path in self.written else "utf-8"
                return [
                    line.encode().decode(charset, "replace").split(given["separator"])
                    for line in self.lines[path]
                ]
            case "data-instream":
                contents = (
                    content.decode(given["charset"], "replace")
                    for content in self.files[path]
                )
                return [
                    text.replace("\n", "").split(given["separator"])
                    for text in contents
                ]
            case "model-instream" if self.models[path]["kind"] == given["type"]:
                return self.models[path]
            case "map" | "filter":
                return list(
                    (map if node_type == "map" else filter)(eval(given["lambda"]), rows)
                )
            case "normalization" if given["method"] != "no":
                convert = {"int": brute_force.whole, "float": brute_force.floating}[
                    given["method"]
                ]
                return [
                    numbers
                    for row in rows
                    if None not in (numbers := list(map(convert, texts(row))))
                ]
            case "split-col":
                return [
                    list(row)[int(given["start"]) : int(given["end"])] for row in rows
                ]
            case "distinct-row":
                return [list(dict.fromkeys(row)) for row in rows]
            case "distinct-col":
                return sorted({row[int(given["columns"])] for row in rows})
            case "sort" if given["columns"].isdigit():
                sorted_rows = sorted(rows, key=lambda row: row[int(given["columns"])])
                return {"True": sorted_rows, "False": sorted_rows[::-1]}[
                    given["ascending"]
                ]
            case "sample":
                return [row for row in rows if self.draw() < float(given["fraction"])]
            case "naive-bayes":
                matrix = np.array(rows, float)
                label_index = int(given["label"])
                labels = [row[label_index] for row in rows]
                predict = brute_force.fit_naive_bayes(
                    np.delete(matrix, label_index, 1), labels, float(given["lambda"])
                )
                return {"kind": node_type, "predict": predict}
            case "fpgrowth":
                # Skip large baskets, as subset enumeration is exponential. Flows whose itemsets are compared have none.
                baskets = [set(row) - {""} for row in rows if len(row) <= 10]
                itemsets = brute_force.frequent_itemsets(
                    baskets, float(given["minSupport"])
                )
                return {"kind": node_type, "parts": sorted(map(",".join, itemsets))}
            case "word2vec":
                word_counts = Counter(word for row in rows for word in row if word)
                return {
                    "kind": node_type,
                    "parts": sorted(
                        word for word, count in word_counts.items() if count >= 5
                    ),
                }
            case "kmeans" | "logistic-regression" | "decision-tree" | "svm" if rows:
                assert np.isfinite(np.array(rows, float)).all()
                return {
                    "kind": node_type,
                    "given": given,
                    "rows": np.array(rows, float),
                }
            case "predict":
                model, rows = (
                    (rows, second_input)
                    if isinstance(rows, dict)
                    else (second_input, rows)
                )
                return list(map(model.get("predict", lambda row: None), rows))
            case "normalization" | "cache":
                return rows
        raise ValueError(f"no valid step: {node_type}")


def _make_scorer(model):
    def predict(row):
        return int(
            np.argmax(
                model["priors"] + np.array(model["vectors"]) @ np.array(row, float)
            )
        )

    return (
        {"kind": model["kind"], "predict": predict}
        if model["priors"]
        else {"kind": model["kind"]}
    )


def _deduplicate_keep_last(pairs):
    result = {}
    for key, value in pairs:
        result.pop(key, None)
        result[key] = value
    return result
