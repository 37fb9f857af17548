"""LLM-generated commentary on briefing tickers and holdings.

The library does not call any service directly. A model wraps any picklable function that maps a prompt
to a response. The function runs on the executors, once per ticker.
"""

import datetime as dt
import pkgutil
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barframe.functions.text import strip
from barframe.operators.briefing import screen_candidates, with_briefing_text
from barframe.operators.keyed import null_safe_join
from barframe.operators.tier_moves import UPGRADES
from barframe.operators.validation import ValidationResult, validate
from barframe.scratch import materialize

MODEL_CONFIG_KEY = "spark.barframe.languageModel"
NO_MODEL_MESSAGE = "no model is configured"

_PICK_PROMPT = """\
You are screening Indian equities for the next trading session. We want stocks that are about to \
move up a momentum tier (Silver, then Golden, then Diamond), not ones that have already peaked.

Ticker: %s
Tier: %s
Past upgrades: %s
Latest indicators: %s
Backtest: %s
Meets our rules for a likely upgrade: %s
Trades above its 200-day average: %s

Look up the latest news on the company and its sector and weigh it with these figures. Begin your \
reply with PICK if the case is strong and with SKIP otherwise, and with your conviction out of 100, \
as in "PICK 80/100: ...". Then explain why in plain text."""

_NEWS_PROMPT = """\
Today is %s. Review the last two days of news that bears on the stock %s. Under the heading "Short \
term", say how it may move the price within a week. Under "Long term", do so for the coming months. \
Close each part with a positive, neutral or negative outlook. Use plain words, 400 at most."""

# Matches the verdict, the conviction and the separator before the explanation. A minus sign is not a separator.
_VERDICT_PATTERN = r"(?i)\A\W*(pick|skip)\b\**(?:[\s:(]*(100|\d\d?)/100\)?\**)?(?:\s*(?:[:,]|[-–—.](?=\s)))?\**\s*"


@dataclass(frozen=True)
class LanguageModel:
    """A prompt-to-response function with its concurrency, timeout and retry settings.

    ``concurrency`` calls run in parallel, by default one per cluster core. A call that raises, returns
    no text or exceeds ``timeout_seconds`` is retried up to ``retries`` times with exponential backoff.
    """

    ask: Callable[[str], str]
    concurrency: int | None = None
    timeout_seconds: float = 120
    retries: int = 1
    pause_seconds: float = 1

    def answer(self, prompt: str) -> tuple[str | None, str | None]:
        """Return ``(response, None)``, or ``(None, error_message)`` from the last attempt if all attempts fail."""
        response, error_message = self._attempt(prompt)
        for retry in range(self.retries):
            if error_message:
                time.sleep(self.pause_seconds * 2**retry)
                response, error_message = self._attempt(prompt)
        return response, error_message

    def _attempt(self, prompt: str) -> tuple[str | None, str | None]:
        thread_pool = ThreadPoolExecutor(1)
        try:
            response = thread_pool.submit(self.ask, prompt).result(self.timeout_seconds)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}".removesuffix(": ")
        finally:
            thread_pool.shutdown(wait=False)
        return (
            (response, None)
            if isinstance(response, str) and response.strip()
            else (None, "the reply was empty")
        )


def load_configured_model(spark: SparkSession) -> LanguageModel | None:
    """Load the model set as ``module:function`` in ``spark.barframe.languageModel``, or return None if unset.

    The ``.concurrency``, ``.timeoutSeconds`` and ``.retries`` settings under that key configure the calls.
    """
    function_path = spark.conf.get(MODEL_CONFIG_KEY, None)
    settings = {
        "concurrency": "concurrency",
        "timeout_seconds": "timeoutSeconds",
        "retries": "retries",
    }
    raw_options = {
        option: spark.conf.get(f"{MODEL_CONFIG_KEY}.{setting}", None)
        for option, setting in settings.items()
    }
    options = {
        option: int(value) for option, value in raw_options.items() if value is not None
    }
    return (
        LanguageModel(pkgutil.resolve_name(function_path), **options)
        if function_path
        else None
    )


def query_model(prompts: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Call the model for each ``prompt`` and add its ``reply``, or an error message in ``failure``.

    Calls are slow and nondeterministic, so the result is materialized to avoid recomputation.
    """
    if model is None:
        return prompts.withColumns(
            {"reply": F.lit(None).cast("string"), "failure": F.lit(NO_MODEL_MESSAGE)}
        )

    @F.pandas_udf("reply string, failure string")
    def query_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(model.answer, batch), columns=["reply", "failure"])

    num_partitions = (
        model.concurrency or prompts.sparkSession.sparkContext.defaultParallelism
    )
    queried = prompts.repartition(num_partitions).withColumn(
        "_answer", query_udf.asNondeterministic()("prompt")
    )
    responses = materialize(queried).select(*prompts.columns, "_answer.*")
    return responses.withColumn("reply", _strip_code_fence(F.col("reply")))


def recommend_picks(briefing: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return a ``verdict``, ``conviction``, ``pick_rank`` and ``explanation`` for each ticker in the briefing.

    Overbought Diamond picks are ``rejected`` without querying the model. Other tickers get the model's
    ``pick`` or ``skip``. If the model fails, the verdict is ``unreviewed`` and the explanation falls back
    to the briefing text. Picks are ranked from 1 by descending conviction; ties share a rank.
    """
    briefing_with_text = materialize(with_briefing_text(briefing))
    prompt_args = [
        "ticker",
        "tier",
        F.to_json(F.struct(*UPGRADES)),
        "indicators_text",
        "backtest_text",
    ]
    prompt = F.format_string(_PICK_PROMPT, *prompt_args, "is_preferred", "above_sma200")
    responses = query_model(
        screen_candidates(briefing_with_text).select("ticker", prompt.alias("prompt")),
        model,
    )

    model_verdict = F.nullif(
        F.lower(F.regexp_extract("reply", _VERDICT_PATTERN, 1)), F.lit("")
    )
    verdict = F.when(F.col("prompt").isNull(), "rejected").otherwise(
        F.coalesce(model_verdict, F.lit("unreviewed"))
    )
    fallback_text = F.concat_ws(" | ", "tier", "indicators_text", "backtest_text")
    explanation = F.when(model_verdict.isNull(), fallback_text).otherwise(
        F.regexp_replace("reply", _VERDICT_PATTERN, "")
    )
    is_verdict_missing = F.col("reply").isNotNull() & model_verdict.isNull()
    verdicts = briefing_with_text.join(responses, "ticker", "left").select(
        "ticker",
        "tier",
        verdict.alias("verdict"),
        F.regexp_extract("reply", _VERDICT_PATTERN, 2)
        .try_cast("int")
        .alias("conviction"),
        explanation.alias("explanation"),
        F.when(is_verdict_missing, "the reply gave no verdict")
        .otherwise(F.col("failure"))
        .alias("failure"),
    )
    ranked = null_safe_join(
        verdicts, _rank_convictions(verdicts), ["verdict", "conviction"], "left"
    )
    return ranked.select(
        "ticker", "tier", "verdict", "conviction", "pick_rank", "explanation", "failure"
    )


def generate_news_commentary(
    report: DataFrame, model: LanguageModel | None, today: dt.date
) -> ValidationResult:
    """Generate short- and long-term news ``commentary``, querying once per distinct symbol across accounts.

    A symbol whose call fails is rejected with its ``failure`` message and does not affect the others.
    """
    symbols = report.groupBy("symbol").agg(F.count("*").alias("holdings"))
    prompts = symbols.withColumn(
        "prompt", F.format_string(_NEWS_PROMPT, F.lit(today.isoformat()), "symbol")
    )
    succeeded, failed = validate(
        query_model(prompts, model), F.col("reply").isNotNull()
    )
    return ValidationResult(
        succeeded.select("symbol", "holdings", F.col("reply").alias("commentary")),
        failed.select("symbol", "failure"),
    )


def _rank_convictions(verdicts: DataFrame) -> DataFrame:
    """Rank the picks' distinct conviction scores. There are at most about 100, so the result is broadcast."""
    score_counts = (
        verdicts.where(F.col("verdict") == "pick")
        .groupBy("verdict", "conviction")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("verdict").orderBy(F.desc_nulls_last("conviction"))
    )
    return F.broadcast(
        score_counts.withColumn(
            "pick_rank", cumulative_count - F.col("count") + 1
        ).drop("count")
    )


def _strip_code_fence(response: Column) -> Column:
    return strip(F.regexp_replace(response, r"\A\s*```(\w*\n)?|```\s*\z", ""))
