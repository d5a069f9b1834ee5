"""Per-language priors: legacy charsets and characters ranked by frequency."""

from dataclasses import dataclass

# Charsets are identified by their Python codec names.
WESTERN_CHARSETS = ("latin-1", "cp1252", "iso8859-15", "cp850", "mac-roman")
CENTRAL_EUROPEAN_CHARSETS = ("cp1250", "iso8859-2")
CYRILLIC_CHARSETS = ("cp1251", "koi8-r", "cp866", "iso8859-5")

# ASCII letters and the non-ASCII symbols that can occur in any language, most frequent first.
ASCII_LETTERS = "eaiontsrldcumpgbhvfkyzjwqx"
COMMON_SYMBOLS = "\N{NO-BREAK SPACE}–“”’«»°€—·©…„‘•®§£"
CJK_SYMBOLS = "。，、（）：「」“”・！？％\N{IDEOGRAPHIC SPACE}"


@dataclass(frozen=True)
class Language:
    """A language's charsets and character frequency profile.

    Attributes:
        charsets: the legacy charsets used for the language.
        letters: lowercase non-ASCII letters, in roughly descending order of frequency.
        is_latin: whether words consist mostly of ASCII letters.
        signs: non-ASCII punctuation, in roughly descending order of frequency.
        everyday: for large scripts, where ``letters`` lists only the most frequent characters, the
            lead bytes of the other common characters in ``charsets[0]``.
    """

    charsets: tuple[str, ...]
    letters: str
    is_latin: bool = True
    signs: str = COMMON_SYMBOLS
    everyday: bytes = b""


def _byte_range(first: int, last: int) -> bytes:
    return bytes(range(first, last + 1))


LANGUAGES = {
    "English": Language(WESTERN_CHARSETS, ""),
    "Spanish": Language(WESTERN_CHARSETS, "óíáéñúü", signs=COMMON_SYMBOLS + "¿¡ºª"),
    "Portuguese": Language(WESTERN_CHARSETS, "ãçéáíóêõúâàô"),
    "French": Language(WESTERN_CHARSETS, "éàèêçôùîûâœëï"),
    "Italian": Language(WESTERN_CHARSETS, "àèùòéì"),
    "German": Language(WESTERN_CHARSETS, "üäöß"),
    "Nordic": Language(WESTERN_CHARSETS, "äåöøæé"),
    "Polish": Language(CENTRAL_EUROPEAN_CHARSETS, "łęążóśćńź"),
    "Czech": Language(CENTRAL_EUROPEAN_CHARSETS, "íáěéřýžčšůúňťďó"),
    "Slovak": Language(CENTRAL_EUROPEAN_CHARSETS, "áíýčéžšúťľňôóďä"),
    "Croatian": Language(CENTRAL_EUROPEAN_CHARSETS, "čšžćđ"),
    "Hungarian": Language(CENTRAL_EUROPEAN_CHARSETS, "éáöóőíüúű"),
    "Romanian": Language(CENTRAL_EUROPEAN_CHARSETS, "ăţşîâ"),
    "Lithuanian": Language(("cp1257",), "ėšųžąįūčę"),
    "Latvian": Language(("cp1257",), "āīēšūņļžķģč"),
    "Estonian": Language(("cp1257",), "äõüöšž"),
    "Turkish": Language(("cp1254",), "ıüşçğöİâ"),
    "Russian": Language(CYRILLIC_CHARSETS, "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфёъ", False),
    "Ukrainian": Language(
        CYRILLIC_CHARSETS, "оанівитерскулдмпзяьбгчхйцжюїшєщфґ", False
    ),
    "Bulgarian": Language(CYRILLIC_CHARSETS, "аоеитнрсвлкдпмзъяугбчцжщйхшфюь", False),
    "Greek": Language(("cp1253",), "αοτεινρπσκμυςηλίόάέγδωήύχθφώβξζψϊ", False),
    "Hebrew": Language(("cp1255",), "יוהלרתמבאשנעםדקחכפסןצגטזךףץ", False),
    "Arabic": Language(
        ("cp1256",),
        "اليمونرتبعةدفهسقكأحجشطصىخإضزذثئءغظآؤ",
        False,
        "،؛؟" + COMMON_SYMBOLS,
    ),
    "Thai": Language(
        ("cp874",), "านรอกเงม่้ยัลวดีทิสตะปบคหแจพขชใไุื็ูโ์ำึถผศซธณญษภฐฟฝฉๆ", False
    ),
    "Japanese": Language(
        ("euc-jp", "shift-jis"),
        "のいにたしてとはるをなかでがすまれっこりもらうあんくさきーンスルトイ日年月人大本中",
        False,
        CJK_SYMBOLS,
        _byte_range(0xA4, 0xA5) + _byte_range(0xB0, 0xCF),
    ),
    "Simplified Chinese": Language(
        ("gb18030",),
        "的一是不了在人有我他这个们中来上大为和国地到以说时要就出会可也对生能而年行发",
        False,
        CJK_SYMBOLS,
        _byte_range(0xB0, 0xD7),
    ),
    "Traditional Chinese": Language(
        ("big5",),
        "的一是不了在人有我他這個們中來上大為和國地到以說時要就出會可也對生能而年行發",
        False,
        CJK_SYMBOLS,
        _byte_range(0xA4, 0xC5),
    ),
    "Korean": Language(
        ("euc-kr",),
        "이다는의에을고하가지로한기은서를사도리자대있어시수정인나일그적으들과니해",
        False,
        everyday=_byte_range(0xB0, 0xC8),
    ),
}
