"""Parsing host text into typed events, fleet-wide.

Each agent's collector extracts fields from auth-log lines and from the
output of ``ps``, ``ss``, ``df`` and ``/proc/meminfo``.  These operators apply
the same extraction to a ``host_lines`` table or stream (``agent_ip,
hostname, collected_at, source, file, line``), with native expressions only.
Collector events carry the time of collection, so ``event_time`` is
``collected_at``; the extraction keeps the collectors' quirks (for example a
``for invalid user bob`` line yields the user ``invalid``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from logwarden.functions import (
    iso_utc_seconds, is_json_object, json_record, text_after, token, tokens, utc_day,
    word_after,
)

#: The longest line the agents' file reader accepts (512 KiB).
MAX_LINE_BYTES = 512 * 1024


def _of_source(lines: DataFrame, *sources: str) -> DataFrame:
    return lines.where(F.col("source").isin(list(sources)))


def line_bytes(line: Column) -> Column:
    """Length of a line in UTF-8 bytes."""
    return F.octet_length(line).cast("bigint")


def oversized_lines(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Lines the agents' reader skips because they exceed its line buffer."""
    return lines.where(line_bytes(F.col("line")) > max_bytes).select(
        "agent_ip", "collected_at", "source", "file", line_bytes(F.col("line")).alias("bytes"))


def within_line_limit(lines: DataFrame, max_bytes: int | None = MAX_LINE_BYTES) -> DataFrame:
    """Drop the lines the agents' reader would skip."""
    if max_bytes is None:
        return lines
    return lines.where(line_bytes(F.col("line")) <= max_bytes)


#: A syslog line: three time tokens (the day may be space-padded), host, message.
SYSLOG_LINE = r"^([^ ]+ {1,2}[^ ]+ [^ ]+) ([^ ]+) (.*)$"


def syslog_time(time_text: Column, collected_at: Column) -> Column:
    """A year-less syslog time read in UTC.

    The year is that of ``collected_at``; a December line collected in
    January belongs to the year before.
    """
    collected = utc_day(collected_at)
    month_token = F.substring_index(time_text, " ", 1)
    year = F.year(collected) - F.when((month_token == "Dec") & (F.month(collected) == 1), 1).otherwise(0)
    text = F.concat_ws(" ", year.cast("string"), F.regexp_replace(time_text, " +", " "), F.lit("+0000"))
    return F.try_to_timestamp(text, F.lit("yyyy MMM d HH:mm:ss Z"))


def parse_syslog(lines: DataFrame, sources=("syslog", "auth")) -> DataFrame:
    """Split syslog-shaped lines into ``time_text``, ``host``, ``message``.

    Lines of another shape give no row; text is neither trimmed nor folded.
    """
    df = _of_source(lines, *sources).where(F.col("line").rlike("(?s)" + SYSLOG_LINE))
    pat = "(?s)" + SYSLOG_LINE
    df = df.select("agent_ip", "collected_at",
                   F.regexp_extract("line", pat, 1).alias("time_text"),
                   F.regexp_extract("line", pat, 2).alias("host"),
                   F.regexp_extract("line", pat, 3).alias("message"))
    return df.withColumn("log_time", syslog_time(F.col("time_text"), F.col("collected_at")))


#: Fields of a collector JSON line.
AGENT_JSON_FIELDS = {
    "type": T.StringType(), "agent_ip": T.StringType(), "timestamp": T.StringType(),
    "user": T.StringType(), "source_ip": T.StringType(), "command": T.StringType(),
    "hostname": T.StringType(), "pid": T.IntegerType(), "port": T.IntegerType(),
    "cpu_p": T.FloatType(),
}


def parse_agent_json(lines: DataFrame) -> DataFrame:
    """Collector JSON lines as typed events; a line that is not a JSON object
    keeps every field NULL and is kept whole under ``log``.
    """
    df = _of_source(lines, "agent_json")
    ok = is_json_object(F.col("line"))
    rec = json_record(F.col("line"), AGENT_JSON_FIELDS)
    df = df.select("collected_at", "file", "line", ok.alias("_ok"),
                   F.inline(F.array(rec)))
    cols = [F.when(F.col("_ok"), F.col(k)).alias(k) for k in AGENT_JSON_FIELDS]
    return df.select("collected_at", "file", *cols,
                     F.when(F.col("_ok"), iso_utc_seconds(F.col("timestamp"))).alias("record_time"),
                     F.when(~F.col("_ok"), F.col("line")).alias("log"))


# Each collector extraction is a *spec*: the rows it applies to and the
# columns it extracts, as expressions over ``line`` (and ``_t``, the line's
# tokens).  A parser applies one spec; the collector job applies all of them
# in a single pass over the lines.

def with_tokens(lines: DataFrame, where: Column | None = None) -> DataFrame:
    """Add the line's tokens as ``_t``; a generator holds them, so each line is split once."""
    found = tokens(F.col("line")) if where is None else F.when(where, tokens(F.col("line")))
    return lines.select("*", F.inline(F.array(F.struct(found.alias("_t")))))


def decimal(text: Column) -> Column:
    """Text that is a plain decimal number, as a float; ``nan``, ``inf`` or ``9d`` give NULL."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text).try_cast("float")


def socket_process(line: Column) -> Column:
    """The first quoted process name after ``users:((``, else empty."""
    rest = text_after(line, "users:((")
    return F.coalesce(F.split_part(rest, F.lit('"'), F.lit(2)), F.lit(""))


def _meminfo_value(snapshot: Column, name: str) -> Column:
    pattern = r"(?m)^" + name + r":\s*([0-9]+)"
    return F.when(snapshot.rlike(pattern), F.regexp_extract(snapshot, pattern, 1)).try_cast("bigint")


def _memory_columns() -> dict:
    _LINE = F.col("line")
    total = _meminfo_value(_LINE, "MemTotal")
    avail = _meminfo_value(_LINE, "MemAvailable")
    used = total - avail
    return {"mem_total_kb": total, "mem_free_kb": _meminfo_value(_LINE, "MemFree"),
            "mem_available_kb": avail, "mem_used_kb": used,
            "mem_used_percent": _percent(used, total)}


def _percent(part: Column, total: Column) -> Column:
    """``part * 100 / total`` truncated toward zero, as the shell's ``$(( ))`` does.

    Computed in wide decimals, so absurd values overflow nowhere; a result that
    is no 32-bit number is NULL.
    """
    hundredfold = part.cast("decimal(20,0)") * 100
    fits = F.abs(hundredfold) < total.cast("decimal(20,0)") * (1 << 31)
    return F.when((total != 0) & fits, F.call_function("div", hundredfold, total.cast("decimal(20,0)"))).cast("int")


#: Record types the collectors extract from host text.
TYPED_SOURCES = ("auth_failure", "auth_success", "sudo_command", "process",
                 "network_connection", "listening_port", "disk_usage", "memory_detail")

#: The extractions that read the line's tokens.
TOKENISED = ("process", "network_connection", "listening_port", "disk_usage")


def resolved_users() -> dict:
    """Corrected user extraction, for ``resolve_user=True``.

    ``for invalid user bob`` gives ``bob`` instead of ``invalid``; sudo lines
    with padded names, with a ``sudo[pid]:`` tag, or PAM session lines give
    the real user, and PAM lines no user.
    """
    line = F.col("line")
    return {
        "auth": F.when(line.rlike(r"for (invalid user )?[^ ]+"),
               F.regexp_extract(line, r"for (?:invalid user )?([^ ]+)", 1)),
        "sudo": F.when(line.rlike(r"sudo(\[[0-9]+\])?: +[^ :(]+ : "),
                       F.regexp_extract(line, r"sudo(?:\[[0-9]+\])?: +([^ :(]+) : ", 1)),
    }


def specs() -> dict:
    """type -> (condition on the source and line, extracted columns)."""
    _LINE = F.col("line")
    _TOK = F.col("_t")
    _FAILED = _LINE.contains("Failed password")
    _ACCEPTED = _LINE.contains("Accepted password")
    return {
    "auth_failure": (
        (F.col("source") == "auth") & _FAILED,
        {"user": word_after(_LINE, "for "), "source_ip": word_after(_LINE, "from "),
         "port": word_after(_LINE, "port ", "[0-9]+").try_cast("int")}),
    "auth_success": (
        (F.col("source") == "auth") & ~_FAILED & _ACCEPTED,
        {"user": word_after(_LINE, "for "), "source_ip": word_after(_LINE, "from ")}),
    "sudo_command": (
        (F.col("source") == "auth") & ~_FAILED & ~_ACCEPTED & _LINE.contains("sudo:"),
        {"user": F.coalesce(word_after(_LINE, "sudo: "), F.lit("")),
         "command": F.coalesce(text_after(_LINE, "COMMAND="), F.lit(""))}),
    "process": (
        (F.col("source") == "ps") & (F.size(_TOK) >= 2) & (token(_TOK, 2) != "PID"),
        {"user": token(_TOK, 1), "pid": token(_TOK, 2).try_cast("int"),
         "cpu_p": decimal(token(_TOK, 3)), "mem_p": decimal(token(_TOK, 4)),
         "command": F.array_join(F.slice(_TOK, 11, 1 << 30), " ")}),
    "network_connection": (
        (F.col("source") == "ss") & _LINE.contains("ESTAB"),
        {"protocol": token(_TOK, 1), "local_address": token(_TOK, 5),
         "remote_address": token(_TOK, 6), "process": socket_process(_LINE),
         "state": F.lit("established")}),
    "listening_port": (
        (F.col("source") == "ss") & _LINE.contains("LISTEN"),
        {"protocol": token(_TOK, 1), "local_address": token(_TOK, 5),
         "process": socket_process(_LINE)}),
    "disk_usage": (
        (F.col("source") == "df") & _LINE.startswith("/dev"),
        {"filesystem": token(_TOK, 1), "size": token(_TOK, 2), "used": token(_TOK, 3),
         "available": token(_TOK, 4),
         "use_percent": F.replace(token(_TOK, 5), F.lit("%"), F.lit("")).try_cast("int"),
         "mount": token(_TOK, 6)}),
    "memory_detail": (F.col("source") == "meminfo", _memory_columns()),
    }


def _apply(lines: DataFrame, type_name: str, resolve_user: bool = False) -> DataFrame:
    cond, cols = specs()[type_name]
    if resolve_user and type_name in ("auth_failure", "auth_success"):
        cols = dict(cols, user=resolved_users()["auth"])
    if resolve_user and type_name == "sudo_command":
        line = F.col("line")
        sudo_line = line.rlike(r"sudo(\[[0-9]+\])?:")
        cond = (F.col("source") == "auth") & ~line.contains("Failed password") \
            & ~line.contains("Accepted password") & sudo_line
        cols = dict(cols, user=resolved_users()["sudo"],
                    command=text_after(line, "COMMAND="))
    # The source test does not read the tokens, so the optimizer applies it
    # first and only the lines of that source are tokenised.
    df = with_tokens(lines).where(cond) if type_name in TOKENISED else lines.where(cond)
    return df.select("agent_ip", F.col("collected_at").alias("event_time"),
                     *[c.alias(k) for k, c in cols.items()])


def parse_auth_failures(lines: DataFrame, resolve_user: bool = False) -> DataFrame:
    """Failed password logins: user, source address and port.

    As the collectors do, ``for invalid user bob`` gives the user
    ``invalid``; ``resolve_user=True`` gives ``bob``.
    """
    return _apply(lines, "auth_failure", resolve_user)


def parse_auth_successes(lines: DataFrame, resolve_user: bool = False) -> DataFrame:
    """Password logins (key logins are not seen): user and source address."""
    return _apply(lines, "auth_success", resolve_user)


def parse_sudo_commands(lines: DataFrame, resolve_user: bool = False) -> DataFrame:
    """Sudo commands: the word after ``sudo: `` and all after ``COMMAND=``.

    Padded names give an empty user and lines without a command an empty
    command, as the collectors produce them.  ``resolve_user=True`` reads
    the real user instead (also from ``sudo[pid]:`` lines) and leaves the
    command NULL when there is none.
    """
    return _apply(lines, "sudo_command", resolve_user)


def parse_processes(lines: DataFrame) -> DataFrame:
    """``ps aux`` rows: user, pid, CPU and memory share, command line.

    Header and blank rows give nothing; the command is tokens 11 onward
    joined by single spaces.
    """
    return _apply(lines, "process")


def parse_connections(lines: DataFrame) -> DataFrame:
    """Established ``ss`` rows: protocol, local and remote address, process."""
    return _apply(lines, "network_connection")


def parse_listening_ports(lines: DataFrame) -> DataFrame:
    """Listening ``ss`` rows: protocol, local address, process."""
    return _apply(lines, "listening_port")


def parse_disk_usage(lines: DataFrame) -> DataFrame:
    """``df -h`` rows of block devices; sizes stay text, mount is token 6."""
    return _apply(lines, "disk_usage")


def parse_memory(lines: DataFrame) -> DataFrame:
    """Meminfo snapshots: used = total - available; percent truncated."""
    return _apply(lines, "memory_detail")


def enrich_host(df: DataFrame, agent_ip: Column | str | None = None,
                hostname: Column | str | None = None) -> DataFrame:
    """Stamp records with the collecting host's address and name.

    Accepts literals or columns; defaults to the ``agent_ip`` and
    ``hostname`` columns already on the rows.
    """
    def as_col(v, name):
        if v is None:
            return F.col(name)
        return v if isinstance(v, Column) else F.lit(v)
    return df.withColumns({"agent_ip": as_col(agent_ip, "agent_ip"),
                           "hostname": as_col(hostname, "hostname")})


def forwarded_records(lines: DataFrame) -> DataFrame:
    """Each host line as the JSON record the transport forwards.

    ``record`` holds source, line, agent address and host name, plus
    ``file`` when the line came from a file; ``at_time`` is ``collected_at``.
    """
    lines = enrich_host(lines)
    rec = F.to_json(F.struct("source", "line", "agent_ip", "hostname", "file"))
    return lines.select(rec.alias("record"), F.col("collected_at").alias("at_time"))


def order_processes(processes: DataFrame) -> DataFrame:
    """Rank each ``ps`` snapshot's processes by CPU share, busiest first.

    A snapshot is one agent at one ``event_time``; ties in CPU are ordered
    by pid.  Every row keeps its rank; there is no limit.
    """
    w = Window.partitionBy("agent_ip", "event_time").orderBy(
        F.col("cpu_p").desc_nulls_last(), F.col("pid").asc_nulls_last())
    return processes.select("agent_ip", "event_time", F.row_number().over(w).alias("rank"),
                            "user", "pid", "cpu_p", "command")


def merge_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of differently shaped inputs; missing columns are NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
