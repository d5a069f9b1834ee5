"""Tests for detecting charsets that are absent from the corpus. The sentences are synthetic."""

import random

from pyspark.sql import functions as F

from ratebook.models.charsets import (
    CHARSETS,
    compute_character_frequencies,
    count_charsets,
    detect_charsets,
)
from ratebook.sources.datasets import read_table
from tests.helpers import make_df

SENTENCES = {
    "latin-1 cp1252 iso8859-15 cp850 mac-roman": [
        "Les élèves ont reçu leur diplôme à la fin de l'été, après une année très chargée.",
        "Die Gebühren für größere Überweisungen werden im nächsten Frühjahr erhöht.",
        "A população da região não tem acesso a serviços públicos há três meses.",
    ],
    "cp1250 iso8859-2": [
        "Wczoraj wieczorem mieszkańcy zgłosili, że światła na głównej ulicy nie działają.",
        "Příští týden začne škola a děti už se těší na své spolužáky i učitele.",
        "A hétvégén hűvös idő várható, ezért érdemes előkészíteni a kabátot.",
    ],
    "cp1257": [
        "Šią savaitę miesto gatvėse prasidėjo didžiųjų tiltų priežiūros darbai.",
        "Nākamajā nedēļā pilsētā sāksies ielu būvdarbi, tāpēc mainīsies kustība.",
    ],
    "cp1254": [
        "Yarın sabah öğrenciler için düzenlenen yarışma yağmur yüzünden başlamayacak."
    ],
    "cp1251 koi8-r cp866 iso8859-5": [
        "Вчера вечером в нашем городе открылась новая библиотека для школьников.",
        "Правителството прие нови мерки за подкрепа на малките предприятия.",
    ],
    "cp1253": ["Η κυβέρνηση ανακοίνωσε χθες νέα μέτρα για τα σχολεία της χώρας."],
    "cp1255": ["הממשלה החליטה אתמול לפתוח ספרייה חדשה במרכז העיר לתלמידים."],
    "cp1256": ["أعلنت الحكومة أمس عن افتتاح مكتبة جديدة في وسط المدينة للطلاب."],
    "cp874": ["เมื่อวานนี้รัฐบาลประกาศเปิดห้องสมุดแห่งใหม่สำหรับนักเรียน"],
    "shift-jis euc-jp": [
        "昨日、駅の近くに新しい図書館が開館し、多くの学生が訪れました。"
    ],
    "gb18030": ["昨天，市中心新建的图书馆正式开放，许多学生前来参观。"],
    "big5": ["昨天，市中心新建的圖書館正式開放，許多學生前來參觀。"],
    "euc-kr": ["어제 시내에 새로운 도서관이 문을 열어 많은 학생들이 찾아왔습니다."],
}


def run_charset_detection(spark, corpus_df, rows):
    payloads_df = make_df(spark, "text string, payload binary", rows)
    combined_df = payloads_df.unionByName(
        corpus_df.select("payload"), allowMissingColumns=True
    )
    frequencies = compute_character_frequencies(combined_df)
    return detect_charsets(
        payloads_df, frequencies, count_charsets(combined_df, frequencies)
    ).collect()


def test_decodes_other_scripts_in_spanish_corpus(spark, sample_dir):
    assert {"utf-8", *" ".join(SENTENCES).split()} == set(CHARSETS)
    rows = [
        (text, text.encode(charset))
        for charsets, texts in SENTENCES.items()
        for charset in charsets.split()
        for text in texts
    ]
    noise_rows = [(None, random.Random(seed).randbytes(200)) for seed in range(20)]
    detected = run_charset_detection(
        spark, read_table(spark, sample_dir, "fetch_responses"), rows + noise_rows
    )
    mismatches = [row for row in detected if row.html != row.text]
    assert len(mismatches) - len(noise_rows) <= 0.05 * len(rows), [
        row for row in mismatches if row.text
    ]
    assert max(row.confidence for row in mismatches) < 0.8, [
        row for row in mismatches if row.text
    ]


def test_foreign_pages_round_trip_through_legacy_charsets(spark, sample_dir):
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    pages = (
        read_table(spark, sample_dir, "foreign_responses")
        .select(text)
        .dropna()
        .collect()
    )
    charsets = """cp1252 cp1250 cp1257 cp1254 cp1251 cp1253 cp1255 cp1256
        gb2312 big5 shift-jis euc-kr"""
    rows = []
    for [page] in pages:
        has_kana = any("ぁ" <= character <= "ん" for character in page)
        for charset in ["shift-jis"] if has_kana else charsets.split():
            if page.encode(charset, "ignore").decode(charset) == page:
                rows.append((page, page.encode(charset)))
                break
    detected = run_charset_detection(spark, make_df(spark, "payload binary", []), rows)
    assert sum(row.html == row.text for row in detected) > 0.97 * len(rows) > 100
