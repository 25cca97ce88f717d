"""Training, model selection, persistence and scoring jobs.

Samples are the labelled rows; their features come from the full text of the
discharge summaries behind them.  The validation tenth is the exact
smallest-hash split, and only training rows fit the IDF weights, the count
scaler and the classifiers.  The feature table is checkpointed once, and all codes
and all candidate settings are fitted in the same passes over it.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from notecoder.functions.keys import sample_id as sample_id_col
from notecoder.operators import cohort
from notecoder.operators import evaluation as ev
from notecoder.operators import features as fx
from notecoder.operators import labels as lb
from notecoder.operators import mentions
from notecoder.operators import models as md
from notecoder.operators import phrase_network as pn
from notecoder.operators import splits
from notecoder.plans import text as txt
from notecoder.plans.labelled import labelled_dataset
from notecoder.session import checkpoint_root, source_folder, work_folder
from notecoder.sources import runs as run_io
from notecoder.sources import tables
from notecoder.sources.reports import write_report
from notecoder.sources import uploads as up

ALL_GROUPS = {g: True for g in fx.GROUPS}
# Candidate settings tried by every training job: feature groups and L2
# penalty.  They are the same for any number of rows; the best by validation
# macro F1 is kept.
CANDIDATES = (
    ({**ALL_GROUPS, "use_main_text": False, "use_section_texts": False}, 0.001),
    (ALL_GROUPS, 0.001),
    (ALL_GROUPS, 0.0003),
    (ALL_GROUPS, 0.003),
)
# Settings that are compared: the groups that can be switched off, and penalties.
SWITCHED_GROUPS = ("use_section_texts", "use_binary_indicators", "use_numerical_features")
PENALTIES = (0.001, 0.01)
# Passes over the rows; after the first ones the weaker half of the settings is dropped.
STEPS = 20
TRIAL_STEPS = 8
RUN_FILE_SCHEMA = "file_id long, run_folder string, file_name string, written_at timestamp, content string"


@dataclass
class TrainingData:
    vocabulary: list[str]
    titles: list[str | None]
    featured: DataFrame  # sample_id, split, y, featured text columns


def featured_frame(df: DataFrame) -> DataFrame:
    """Cleaned text, sections, flags, counts and weighted text for a ``text`` column."""
    return txt.with_weighted_text(txt.with_section_flags(txt.with_sections(txt.with_clean_text(df))))


def sample_texts(notes: DataFrame, samples: DataFrame, one_note: bool = False) -> DataFrame:
    """The full text behind each sample: its notes' distinct texts, joined, or the longest alone."""
    snip = cohort.snippet(cohort.filter_category(notes).select("subject_id", "hadm_id", "text"))
    keyed = snip.select(sample_id_col().alias("sample_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.join(samples.select("sample_id"), "sample_id", "left_semi")
    # Text work downstream is CPU-heavy: keep at least one partition per core.
    spark = notes.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = (F.max(F.struct(F.length("text"), "text"))["text"] if one_note
            else F.array_join(F.array_sort(F.collect_set("text")), "\n"))
    return keyed.repartition(parts, "sample_id").groupBy("sample_id").agg(text.alias("text"))


def training_data(spark: SparkSession, source_dir: str, test_rows: bool = False, one_note: bool = False) -> TrainingData:
    """Split samples with label vectors and featured text, plus the vocabulary.

    With ``test_rows`` a tenth is set apart as ``test`` before the rest is split. With
    ``one_note`` the text is that of one note, even where several are behind a sample.
    """
    checkpoint_root(spark)
    samples = labelled_dataset(spark, source_dir).select("sample_id", "icd9_codes").checkpoint()
    samples = lb.with_labels(samples)
    vocab = lb.label_vocabulary(samples, tables.dictionary(spark, source_dir))
    vocabulary = lb.vocabulary_list(vocab)
    titles_by_code = lb.vocabulary_titles(vocab)
    titles = [titles_by_code.get(c) for c in vocabulary]
    if test_rows:
        known, test = splits.without_test_rows(samples)
        split = splits.smallest_hash_split(known).unionByName(test.withColumn("split", F.lit(splits.TEST)))
    else:
        split = splits.smallest_hash_split(samples)
    split = split.select(
        "sample_id", "split", lb.multi_hot("labels", vocabulary).alias("y"))
    texts = sample_texts(tables.notes(spark, source_dir), samples, one_note)
    featured = featured_frame(texts).join(split, "sample_id")
    return TrainingData(vocabulary, titles, featured)


def token_table(data: TrainingData) -> DataFrame:
    """Feature inputs and labels of every sample, checkpointed once so that each pass
    and each setting reuses the text work."""
    return md.feature_inputs(fx.with_model_tokens(data.featured, data.titles), "sample_id", "split", "y").checkpoint()


def validation_cells(scored: DataFrame, model: md.CodeModel) -> DataFrame:
    return ev.cells_from_arrays(scored, model.vocabulary, "y", "raw_probabilities",
                                threshold=model.threshold)


def setting_cells(trainer: md.Trainer, valid: DataFrame, vocabulary: list[str], threshold: float = 0.5) -> DataFrame:
    """Validation cells of every setting that ``trainer`` holds; ``run_id`` is its place."""
    n = len(vocabulary)
    codes = F.array(*[F.lit(c) for c in vocabulary])
    each = F.transform(F.sequence(F.lit(0), F.lit(len(trainer.settings) - 1)), lambda k: F.struct(
        k.cast("string").alias("run_id"), F.slice("raw_probabilities", k * n + 1, n).alias("p")))
    scored = md.probabilities(valid, trainer.features, trainer.x).select("sample_id", "y", F.explode(each).alias("s"))
    cells = scored.select("sample_id", "s.run_id", F.explode(F.arrays_zip(
        codes.alias("code"), F.col("y"), F.col("s.p").alias("score"))).alias("c"))
    return cells.select("run_id", F.col("sample_id").alias("hadm_id"), "c.code", "c.score", "c.y",
                        (F.col("c.score") > threshold).cast("int").alias("pred")).checkpoint()


def macro_f1(cells: DataFrame) -> dict[str, float]:
    """Mean F1 over codes, by ``run_id``."""
    rows = ev.per_code_metrics(cells).groupBy("run_id").agg(F.avg("f1").alias("f1")).collect()
    return {r["run_id"]: float(r["f1"] or 0.0) for r in rows}


def mean_auc(cells: DataFrame) -> dict[str, float]:
    """Mean ROC AUC over codes that have both classes, by ``run_id``."""
    counts = cells.groupBy("run_id", "code").agg(F.sum("y").alias("p"), F.count(F.lit(1)).alias("n"))
    both = counts.where((F.col("p") > 0) & (F.col("p") < F.col("n"))).select("run_id", "code")
    rows = ev.roc_auc(cells).join(both, ["run_id", "code"], "left_semi").groupBy("run_id").agg(F.avg("auc").alias("auc")).collect()
    return {r["run_id"]: float(r["auc"] or 0.0) for r in rows}


def new_trainer(data: TrainingData, tokens: DataFrame, settings, weighted: bool = False) -> md.Trainer:
    """A trainer for ``(groups, penalty)`` settings, with everything fitted on training rows."""
    train = tokens.where(F.col("split") == splits.TRAIN)
    features = md.fit_features(train)
    return md.Trainer(md.training_blocks(train, features), features, len(data.vocabulary),
                      [md.Setting(*s) for s in settings], weighted)


def model_of(trainer: md.Trainer, k: int, data: TrainingData, f1: float, weighted: bool = False) -> md.CodeModel:
    """The model under setting ``k`` as it stands."""
    setting = trainer.settings[k]
    about = {"groups": setting.groups, "penalty": setting.penalty, "steps": trainer.steps, "weighted": weighted,
             "text_column": "clinical_weighted_text", "validation_f1_macro": f1}
    if weighted:
        about["positive_weights"] = trainer.positive_weight.tolist()
    return md.CodeModel(data.vocabulary, data.titles, trainer.features, trainer.weights(k), settings=about)


def fit_best(data: TrainingData, weighted: bool = False, candidates=CANDIDATES, steps: int = STEPS,
             tokens: DataFrame | None = None):
    """Fit all candidate settings together and keep the best by validation macro F1.

    Of three settings or more the weaker half is dropped after a few steps; the others go
    on from there. Returns the best model and its validation rows with ``raw_probabilities``.
    """
    tokens = token_table(data) if tokens is None else tokens
    valid = tokens.where(F.col("split") == splits.VALIDATION)
    trainer = new_trainer(data, tokens, candidates, weighted)

    def best_first() -> list[tuple[float, int]]:
        f1 = macro_f1(setting_cells(trainer, valid, data.vocabulary))
        return sorted(((f1.get(str(k), 0.0), k) for k in range(len(trainer.settings))), key=lambda e: (-e[0], e[1]))

    if len(candidates) > 2:
        trainer.run(min(TRIAL_STEPS, steps))
        trainer.keep(sorted(k for _, k in best_first()[:-(-len(candidates) // 2)]))
    trainer.run(steps - trainer.steps)
    f1, k = best_first()[0]
    model = model_of(trainer, k, data, f1, weighted)
    return model, md.probabilities(valid, model.features, model.weights)


def write_run_manifest(spark: SparkSession, model: md.CodeModel, path: str) -> None:
    """Record settings, label order and validation score of a training run.

    The files of a run are rows of a JSON table, as ``sources.runs.training_manifests``
    reads them; ``run_manifests`` reads them back.
    """
    groups = model.settings.get("groups", {})
    files = {
        "config.json": {"model_name": "logistic regression per code", "threshold": model.threshold,
                        "text_column": model.settings.get("text_column"), **groups},
        "feature_info.json": {"icd9_codes": model.vocabulary},
        "eval_results.json": {"eval_f1_macro": model.settings.get("validation_f1_macro")}}
    folder, now = posixpath.basename(posixpath.dirname(path)), datetime.now(timezone.utc)
    rows = [(k, folder, name, now, json.dumps(content)) for k, (name, content) in enumerate(files.items())]
    spark.createDataFrame(rows, RUN_FILE_SCHEMA).coalesce(1).write.mode("overwrite").json(path)


def run_manifests(spark: SparkSession, path: str) -> DataFrame:
    """The manifests of this library's own training runs; ``path`` may hold wildcards."""
    return run_io.training_manifests(spark.read.schema(RUN_FILE_SCHEMA).json(path))[0]


def _validation_output(scored: DataFrame, model: md.CodeModel) -> DataFrame:
    codes = F.array(*[F.lit(c) for c in model.vocabulary])
    z = F.arrays_zip(codes.alias("code"), F.col("y").alias("y"),
                     F.col("raw_probabilities").alias("probability"))
    return scored.select("sample_id", F.explode(z).alias("c")).select(
        "sample_id", "c.code", F.col("c.y").cast("int").alias("y"),
        F.col("c.probability").cast("double").alias("probability"))


def trained_model(spark: SparkSession, source_dir: str, weighted: bool = False, name: str = "model"):
    """Train, save and reload a model; returns the reloaded model and the
    validation scores of the trained one."""
    data = training_data(spark, source_dir)
    model, scored = fit_best(data, weighted=weighted)
    folder = work_folder(spark, name)
    md.save_model(model, posixpath.join(folder, "model"))
    write_run_manifest(spark, model, posixpath.join(folder, "manifest"))
    return md.load_model(spark, posixpath.join(folder, "model")), scored, data


def registered_model(spark: SparkSession, source_dir: str, weighted: bool = False,
                     retrain: bool = False) -> md.CodeModel:
    """The current model for a folder of tables, trained on first use or with ``retrain``.

    New rows alone don't change it. Each training is a version of its own, and the name of
    the current one is written last, so a training that fails leaves the old one in use.
    """
    return md.load_model(spark, _current_version(spark, source_dir, weighted, retrain))


def pinned_model(spark: SparkSession, source_dir: str, folder: str) -> md.CodeModel:
    """The model that was current when ``folder`` first asked, even after a new training.

    Streams use it, so that all rows of one output come from one model.
    """
    pin = posixpath.join(folder, "model-version")
    if not tables.written(spark, pin):
        _write_version(spark, _current_version(spark, source_dir), pin)
    return md.load_model(spark, spark.read.text(pin).first()[0])


def _write_version(spark: SparkSession, path: str, name: str) -> None:
    spark.createDataFrame([(path,)], "value string").coalesce(1).write.mode("overwrite").text(name)


def _current_version(spark: SparkSession, source_dir: str, weighted: bool = False, retrain: bool = False) -> str:
    settings = hashlib.md5(f"{fx.FEATURES_VERSION}|{CANDIDATES}|{weighted}".encode()).hexdigest()
    folder = posixpath.join(source_folder(spark, "model-registry", source_dir), settings)
    current = posixpath.join(folder, "current")
    if retrain or not tables.written(spark, current):
        model, _ = fit_best(training_data(spark, source_dir), weighted=weighted)
        path = posixpath.join(folder, uuid.uuid4().hex)
        md.save_model(model, posixpath.join(path, "model"))
        write_run_manifest(spark, model, posixpath.join(path, "manifest"))
        _write_version(spark, posixpath.join(path, "model"), current)
    return spark.read.text(current).first()[0]


# ------------------------------------------------------------------ jobs

def train_code_classifiers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    model, scored, _ = trained_model(spark, source_dir, name="code-classifiers")
    return _validation_output(scored, model)


def train_weighted_code_classifiers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    model, scored, _ = trained_model(spark, source_dir, weighted=True, name="weighted-classifiers")
    return _validation_output(scored, model)


def evaluate_trained_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of a new model on a tenth of the samples that took no part in its making.

    Also writes, to the job's folder ``model-evaluation``, predicted beside true codes for
    each test sample, a JSON report, and per-code scores as CSV by falling prevalence.
    """
    data = training_data(spark, source_dir, test_rows=True)
    tokens = token_table(data)
    model, _ = fit_best(data, tokens=tokens)
    test = md.probabilities(tokens.where(F.col("split") == splits.TEST), model.features, model.weights)
    folder = source_folder(spark, "model-evaluation", source_dir)
    codes, _ = md.decode(model)
    true = F.filter(F.transform(F.arrays_zip(F.array(*map(F.lit, model.vocabulary)).alias("code"), F.col("y").alias("y")),
                                lambda z: F.when(z["y"] == 1, z["code"])), lambda c: c.isNotNull())
    predictions = posixpath.join(folder, "predictions")
    test.select("sample_id", "y", "raw_probabilities", codes.alias("predicted_codes"),
                true.alias("true_codes")).write.mode("overwrite").parquet(predictions)
    cells = ev.compare_predictions(spark.read.parquet(predictions), labelled_dataset(spark, source_dir),
                                   model.vocabulary, model.threshold).checkpoint()
    labels = ev.run_labels(spark.createDataFrame([("model", model.vocabulary)], "run_id string, label_order array<string>"))
    summary = ev.evaluate(cells, labels)
    write_report(summary, ev.code_report(cells, labels), posixpath.join(folder, "report"))
    return summary.drop("run_id")


def save_and_reload_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation scores of the trained model beside those of its reloaded copy."""
    loaded, scored, data = trained_model(spark, source_dir, name="saved-model")
    valid = data.featured.where(F.col("split") == splits.VALIDATION)
    rescored = md.score(fx.with_model_tokens(valid, loaded.titles), loaded)
    before = _validation_output(scored, loaded)
    after = _validation_output(rescored, loaded).withColumnRenamed("probability", "reloaded_probability")
    return before.join(after.drop("y"), ["sample_id", "code"])


def score_texts(df: DataFrame, model: md.CodeModel, threshold: float | None = None) -> DataFrame:
    """Score a frame with a ``text`` column: probabilities, codes and titles.

    Without a ``threshold`` the model's own decides which codes are predicted."""
    featured = featured_frame(df.withColumn("text", F.coalesce("text", F.lit(""))))
    scored = md.score(fx.with_model_tokens(featured, model.titles), model)
    codes, titles = md.decode(model, threshold=threshold)
    return scored.withColumn("predicted_icd9_codes", codes).withColumn("predicted_descriptions", titles)


def predict_note_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every discharge summary; predictions are written by chart year."""
    model = registered_model(spark, source_dir)
    notes = cohort.filter_category(tables.notes(spark, source_dir)).select("row_id", "chartdate", "text")
    scored = score_texts(notes, model).select(
        "row_id", F.year("chartdate").alias("chart_year"), "raw_probabilities",
        "predicted_icd9_codes", "predicted_descriptions")
    path = work_folder(spark, "note-predictions-out")
    scored.hint("rebalance", "chart_year").write.mode("overwrite").partitionBy("chart_year").parquet(path)
    return spark.read.parquet(path).select("row_id", "raw_probabilities", "predicted_icd9_codes",
                                           "predicted_descriptions")


def predict_uploads(uploads_df: DataFrame, model: md.CodeModel) -> DataFrame:
    """Parse uploaded files and score only their note text."""
    parsed = up.parse_uploads(uploads_df).withColumn("text", F.col("note_text"))
    return score_texts(parsed, model).select(
        "file_id", "raw_probabilities", "predicted_icd9_codes", "predicted_descriptions",
        "reference_codes")


def predict_uploaded_notes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    model = registered_model(spark, source_dir)
    return predict_uploads(tables.uploads(spark, source_dir), model)


def code_note_folder(spark: SparkSession, folder: str, model: md.CodeModel, output: str,
                     threshold: float = 0.2) -> DataFrame:
    """Code every note file in ``folder`` and write the predictions to ``output`` as Parquet.

    Only the text above a file's separator line is scored. The threshold is low so that
    coders see likely codes too and can strike them out.
    """
    parsed = up.parse_uploads(up.read_note_files(spark, folder)).withColumn("text", F.col("note_text"))
    score_texts(parsed, model, threshold).select(
        "file_name", "raw_probabilities", "predicted_icd9_codes",
        "predicted_descriptions").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def feature_group_contributions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation AUC with all feature groups and with each one left out, fitted together."""
    data = training_data(spark, source_dir)
    return group_contributions(data, token_table(data))


def group_contributions(data: TrainingData, tokens: DataFrame, penalty: float = 0.001, steps: int = STEPS) -> DataFrame:
    """``left_out, validation_auc, contribution``: what the AUC loses without each group."""
    left_out = [None, *fx.GROUPS]
    trainer = new_trainer(data, tokens, [({g: g != out for g in fx.GROUPS}, penalty) for out in left_out])
    trainer.run(steps)
    auc = mean_auc(setting_cells(trainer, tokens.where(F.col("split") == splits.VALIDATION), data.vocabulary))
    rows = [(out or "none", auc.get(str(k), 0.0), auc.get("0", 0.0) - auc.get(str(k), 0.0)) for k, out in enumerate(left_out)]
    return tokens.sparkSession.createDataFrame(rows, "left_out string, validation_auc double, contribution double")


def compare_settings(data: TrainingData, tokens: DataFrame, penalties=PENALTIES, steps: int = STEPS) -> DataFrame:
    """Validation scores of every combination of switched groups and penalties, best first.

    All of them share each pass over the training rows.
    """
    switched = [dict(zip(SWITCHED_GROUPS, on)) for on in product((True, False), repeat=len(SWITCHED_GROUPS))]
    settings = [({**ALL_GROUPS, **groups}, float(penalty)) for groups in switched for penalty in penalties]
    trainer = new_trainer(data, tokens, settings)
    trainer.run(steps)
    cells = setting_cells(trainer, tokens.where(F.col("split") == splits.VALIDATION), data.vocabulary)
    spark = tokens.sparkSession
    names = [str(k) for k in range(len(settings))]
    labels = ev.run_labels(spark.createDataFrame([(k, data.vocabulary) for k in names], "run_id string, label_order array<string>"))
    known = spark.createDataFrame([(k, *(groups[g] for g in SWITCHED_GROUPS), penalty) for k, (groups, penalty) in zip(names, settings)],
                                  "run_id string, " + "".join(f"{g} boolean, " for g in SWITCHED_GROUPS) + "penalty double")
    # One row for each setting.
    order = Window.orderBy(F.desc("f1_macro"), F.col("run_id").cast("int"))
    return known.join(ev.evaluate(cells, labels), "run_id").select(
        *SWITCHED_GROUPS, "penalty", "true_positives", "false_positives", "false_negatives", "true_negatives",
        "micro_f1", "f1_macro", "subset_accuracy", "auc", "loss", F.row_number().over(order).cast("int").alias("rank"))


def compare_model_settings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    data = training_data(spark, source_dir)
    return compare_settings(data, token_table(data))


def fit_phrase_network(data: TrainingData, inputs: DataFrame, rounds: int = pn.ROUNDS) -> pn.PhraseNetwork:
    """Train a phrase network on the training rows of ``inputs``.

    Its detectors start at the phrases that best mark each code there.
    """
    codes = F.filter(F.transform(F.arrays_zip(F.array(*map(F.lit, data.vocabulary)).alias("code"), F.col("y").alias("y")),
                                 lambda z: F.when(z["y"] == 1, z["code"])), lambda c: c.isNotNull())
    train = inputs.where(F.col("split") == splits.TRAIN)
    n, n_facts, *per_code = train.agg(F.count(F.lit(1)), F.max(F.size("facts")), *[
        F.sum(F.get("y", F.lit(k)).cast("long")) for k in range(len(data.vocabulary))]).first()
    if not n:
        raise ValueError("no training rows to learn phrases from")
    grams = txt.phrases(train.select(codes.alias("codes"), F.array_join("words", " ").alias("text")), "text", "codes")
    marks = mentions.distinctive_phrases(grams, data.vocabulary, per_code, n, k=3 * pn.DETECTORS).orderBy("rank", "icd9_code")
    phrases = list(dict.fromkeys(r["phrase"] for r in marks.select("phrase").collect()))
    words = pn.word_list(train)
    network = pn.new_network(words, data.vocabulary, n_facts, phrases)
    return pn.train(network, pn.training_rows(pn.encoded(train, words)), rounds)


def train_phrase_network_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation scores of a new phrase network, with the phrase that speaks most for each code.

    The network is saved in the job's folder ``phrase-network`` and scores as loaded from there.
    """
    data = training_data(spark, source_dir, one_note=True)
    inputs = pn.network_inputs(data.featured, "sample_id", "split", "y").checkpoint()
    folder = source_folder(spark, "phrase-network", source_dir)
    pn.save_network(spark, fit_phrase_network(data, inputs), folder)
    valid = inputs.where(F.col("split") == splits.VALIDATION)
    return pn.score(valid, pn.load_network(spark, folder)).select(
        "sample_id", "code", F.get("y", F.col("_k")).cast("int").alias("y"), "probability", "phrase")


def early_stopping_selection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate one training at growing numbers of steps, stop after two evaluations
    without a better validation macro F1 and keep the best.

    The training goes on between evaluations, so no step is repeated. The kept model and
    its manifest are in the job's folder ``early-stopping``."""
    data = training_data(spark, source_dir)
    tokens = token_table(data)
    trainer = new_trainer(data, tokens, [(ALL_GROUPS, 0.001)])
    valid = tokens.where(F.col("split") == splits.VALIDATION)
    evaluations, best, since, patience, kept = [], -1.0, 0, 2, None
    for step, steps in enumerate((1, 2, 4, 8, 16, 32, 64)):
        trainer.run(steps - trainer.steps)
        f1 = macro_f1(setting_cells(trainer, valid, data.vocabulary)).get("0", 0.0)
        since = 0 if f1 > best else since + 1
        best, kept = (f1, model_of(trainer, 0, data, f1)) if f1 > best else (best, kept)
        evaluations.append((step, steps, f1))
        if since >= patience:
            break
    folder = source_folder(spark, "early-stopping", source_dir)
    md.save_model(kept, posixpath.join(folder, "model"))
    write_run_manifest(spark, kept, posixpath.join(folder, "manifest"))
    return select_checkpoint(spark.createDataFrame(evaluations, "step int, max_iter int, f1_macro double"),
                             patience)


def select_checkpoint(evals: DataFrame, patience: int = 2) -> DataFrame:
    """Running best, evaluations since the last improvement, the kept checkpoint
    and where patience ran out, over a small table of evaluations."""
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    marked = evals.withColumn("best_before", F.max("f1_macro").over(upto)).withColumn(
        "improved", F.col("best_before").isNull() | (F.col("f1_macro") > F.col("best_before")))
    marked = marked.withColumn("improvements", F.sum(F.col("improved").cast("int")).over(
        Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)))
    since = F.row_number().over(Window.partitionBy("improvements").orderBy("step")) - 1
    marked = marked.withColumn("since_improvement", since.cast("int"))
    best_step = F.first("step").over(Window.orderBy(F.desc("f1_macro"), F.asc("step")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    return marked.select("step", "max_iter", "f1_macro", "since_improvement",
                         (F.col("step") == best_step).alias("kept"),
                         (F.col("since_improvement") >= patience).alias("stopped"))
